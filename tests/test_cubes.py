"""Tests for JSON-stat cube decoding and downstream jobs, using small synthetic documents."""

import itertools
import json
import random

import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake.operators.common import ranking
from civiclake.operators.cubes import decoding, series
from civiclake.plans import cubes as jobs
from civiclake.sources import jsonstat
from civiclake.sources.lake import CUBE_OBSERVATIONS, Lake
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    shuffled_bytes,
    collect_sorted,
    write_inputs,
)


def make_cube(dimensions: dict, value, **extra_fields) -> dict:
    """Build a JSON-stat document. Each dimension is a code list or a full category object."""
    categories = {
        name: codes if isinstance(codes, dict) else {"index": codes}
        for name, codes in dimensions.items()
    }
    return {
        "id": list(categories),
        "size": [len(category["index"]) for category in categories.values()],
        "dimension": {
            name: {"category": category} for name, category in categories.items()
        },
        "value": value,
    } | extra_fields


def make_document_rows(*payloads, times=()) -> list[tuple]:
    json_strings = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    timestamped = itertools.zip_longest(times, json_strings)
    return [
        (document_id, "set", *document)
        for document_id, document in enumerate(timestamped)
    ]


def documents(spark, *payloads, times=()):
    return make_df(spark, "cube_documents", make_document_rows(*payloads, times=times))


def test_structural_errors_are_reported_in_precedence_order(spark):
    valid_cube = make_cube(
        {"geo": ["IT"], "time": ["2022", "2023"]}, [], label="Title", source=5
    )

    def with_geo(category) -> dict:
        return valid_cube | {
            "dimension": valid_cube["dimension"] | {"geo": {"category": category}}
        }

    cases = [
        (valid_cube, None),
        (valid_cube | {"dimension": valid_cube["dimension"] | {"unused": "x"}}, None),
        (json.dumps(valid_cube) + " retry", "not_json_object"),
        ("[]", "not_json_object"),
        ("", "not_json_object"),
        ({}, "bad_dimensions"),
        (valid_cube | {"id": []}, "bad_dimensions"),
        (valid_cube | {"id": '["geo", "time"]'}, "bad_dimensions"),
        (valid_cube | {"size": [1]}, "bad_dimensions"),
        (with_geo({"index": "IT"}), "bad_index"),
        (with_geo({"index": '["IT"]'}), "bad_index"),
        (with_geo({"index": None}) | {"size": [1, 9]}, "bad_index"),
        (with_geo({}), "size_mismatch"),
        (valid_cube | {"size": [1, 3]}, "size_mismatch"),
        (valid_cube | {"size": [1, "2"]}, "size_mismatch"),
        (valid_cube | {"dimension": []}, "size_mismatch"),
    ]
    catalog_df = decoding.build_catalog(
        documents(spark, *(payload for payload, _ in cases))
    )
    rows = sorted(catalog_df.collect())
    assert [row.error for row in rows] == [error for _, error in cases]
    assert rows[0][3:] == ("Title", None, None, 2, 2, None)
    assert (rows[2].label, rows[6].label, rows[6].cell_count) == (None, "Title", None)
    with pytest.raises(ValueError, match=r"2 \(not_json_object\)"):
        decoding.require_valid_documents(catalog_df)


def test_decoder_tolerates_invalid_field_types(spark):
    geo = {"index": {"IT": 1, "FR": 0}, "label": {"IT": "Italia"}}
    valid_cube = {"label": "x"} | make_cube(
        {"geo": geo, "time": ["1"]}, [1, 2], status={"1": "p"}
    )
    fuzz_values = [
        None,
        True,
        -1,
        2.5,
        1e400,
        10**30,
        "",
        "[1]",
        "{}",
        [],
        {},
        [[None]],
        {"a": [{}]},
    ]

    def generate_mutations(node):
        """Yield every copy of a JSON value with one node replaced by a fuzz value."""
        yield from fuzz_values
        if isinstance(node, dict):
            yield from (
                node | {key: mutated}
                for key in node
                for mutated in generate_mutations(node[key])
            )
        elif isinstance(node, list):
            for i, item in enumerate(node):
                yield from (
                    [*node[:i], mutated, *node[i + 1 :]]
                    for mutated in generate_mutations(item)
                )

    payloads = list(generate_mutations(valid_cube))
    df = documents(spark, *map(json.dumps, payloads))
    valid_df = decoding.build_catalog(df).where("error IS NULL")
    valid_cell_counts = dict(collect_sorted(valid_df, "document_id", "cell_count"))
    assert (
        dict(collect_sorted(decoding.full_grid(df).groupBy("document_id").count()))
        == valid_cell_counts
    )
    assert (
        decoding.extract_keyed_cells(df).count()
        == decoding.observations(df).count()
        > 0
    )
    structural_keys = ("id", "size", "dimension")
    assert all(
        document_id in valid_cell_counts
        for document_id, payload in enumerate(payloads)
        if isinstance(payload, dict)
        and all(payload.get(key) is valid_cube[key] for key in structural_keys)
    )


def test_random_cube_grids_match_cartesian_product_of_codes(spark):
    rng = random.Random(5)
    raw_to_parsed = {
        0: 0.0,
        2.5: 2.5,
        " 1e2 ": 100.0,
        ":": None,
        "12,5": None,
        None: None,
        True: None,
    }
    shapes = [[rng.randint(1, 4) for _ in range(rng.randint(1, 4))] for _ in range(30)]
    payloads, expected = [], []
    sparse_positions = {
        (150, 140): [3, 13_000],
        (5000,): [],
        (3, 9000): [5000, 12_288, 26_999],
    }
    shapes += [[3, 0], [2] * 8, [2] * 11, [70, 130], [4096], *sparse_positions]
    for document_id, sizes in enumerate(shapes):
        codes = {
            f"D{axis}": [f"c{n}" for n in range(size)]
            for axis, size in enumerate(sizes)
        }
        combinations = list(itertools.product(*codes.values()))
        positions = sparse_positions.get(tuple(sizes), range(len(combinations) + 2))
        values = {pos: rng.choice(list(raw_to_parsed)) for pos in positions}
        statuses = {pos: rng.choice("pe") for pos in positions if rng.random() < 0.3}

        def encode_dense_or_sparse(cells: dict):
            dense = [cells.get(pos) for pos in range(max(cells, default=-1) + 1)]
            return rng.choice(
                [dense, dict(rng.sample(list(cells.items()), len(cells)))]
            )

        def make_category(dim_codes: list[str]) -> dict:
            index_entries = [
                (code, 7 * ordinal) for ordinal, code in enumerate(dim_codes)
            ]
            index = rng.choice(
                [dim_codes, dict(rng.sample(index_entries, len(index_entries)))]
            )
            return {"index": index, "label": {"c1": "Uno è", "c0": None, "other": "x"}}

        dimensions = {
            name: make_category(dim_codes) for name, dim_codes in codes.items()
        }
        payloads.append(
            make_cube(
                dimensions,
                encode_dense_or_sparse(values),
                status=encode_dense_or_sparse(statuses),
            )
        )
        for pos, cell in enumerate(combinations):
            labels = ["Uno è" if code == "c1" else code for code in cell]
            value = raw_to_parsed[values.get(pos)]
            expected.append(
                (
                    document_id,
                    pos,
                    list(codes),
                    list(cell),
                    labels,
                    value,
                    statuses.get(pos),
                )
            )

    df = documents(spark, *payloads)
    grid_df = decoding.full_grid(df)
    assert collect_sorted(grid_df) == sort_rows(expected)
    numeric_rows = [row for row in expected if row[5] is not None]
    assert collect_sorted(decoding.observations(df), *grid_df.columns) == sort_rows(
        numeric_rows
    )


def test_decoder_handles_index_ties_duplicates_and_invalid_keys(spark):
    payload = """{"id": ["a", "b"], "size": [3, 2], "status": "p",
        "dimension": {
            "a": {"category": {"index": {"z": 9, "y": 1, "x": 1, "z": 0.5},
                               "label": {"y": "first", "y": "last"}}},
            "b": {"category": {"index": [7, 7], "label": {"7": "seven"}}}},
        "value": {"0": 1, "0": 2, "1": 3, "1": null, "02": 4, "-1": 5, "x": 6, "5": NaN}}"""
    df = documents(spark, payload)
    assert collect_sorted(
        decoding.extract_code_lists(df), "dimension_name", "ordinal", "code", "label"
    ) == [
        ("a", 0, "z", "z"),
        ("a", 1, "y", "last"),
        ("a", 2, "x", "x"),
        ("b", 0, "7", "seven"),
        ("b", 1, "7", "seven"),
    ]
    assert collect_sorted(decoding.observations(df), "position", "value", "status") == [
        (0, 2.0, None)
    ]


def test_large_sparse_cube_expands_only_stored_cells(spark):
    codes = [str(i) for i in range(1000)]
    sparse_cube = make_cube(
        {name: codes for name in "abcdef"}, {"123456789012345678": 1}
    )
    assert collect_sorted(
        decoding.observations(documents(spark, sparse_cube)), "codes"
    ) == [(["123", "456", "789", "12", "345", "678"],)]


def test_resolves_codes_for_sparse_cells_in_high_cardinality_dimension(spark):
    sparse_cube = make_cube(
        {"a": ["x", "y"], "b": list(map(str, range(9000)))}, {"17999": 1, "3": 2}
    )
    codes = collect_sorted(
        decoding.observations(documents(spark, sparse_cube)), "codes"
    )
    assert codes == [(["x", "3"],), (["y", "8999"],)]


def test_dimension_lookup_normalizes_names_and_uses_last_match(spark, tmp_path):
    payload = make_cube(
        {"GEO": ["FR"], "INDIC IS": [" i "], "geo": ["IT"], "Età": ["Y1"]}, [1]
    )
    data_dir = write_inputs(tmp_path, cube_documents=make_document_rows(payload, "{"))
    observations_df = jobs.clean_cube_observations(spark, data_dir, tmp_path / "out")
    assert collect_sorted(observations_df, "indic_is", "geo", "unit") == [
        (" i ", "IT", None)
    ]

    lake = Lake(spark, tmp_path / "out")
    assert collect_sorted(lake.read(CUBE_OBSERVATIONS), "codes") == [
        (["FR", " i ", "IT", "Y1"],)
    ]
    quarantined_df = spark.read.parquet(
        lake.folder("quarantine", "cube_documents.parquet")
    )
    assert collect_sorted(quarantined_df) == [(1, "set", "not_json_object")]
    assert collect_sorted(
        jobs.cube_long_table(spark, data_dir), "eta", "eta_label"
    ) == [("Y1", "Y1")]


def test_expansion_and_sort_partitions_scale_with_cell_count(
    spark, tmp_path, monkeypatch, settings
):
    partition_counts = []
    original_publish = Lake.publish

    def publish_spy(lake, dataset, df):
        if dataset == CUBE_OBSERVATIONS:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_publish(lake, dataset, df)

    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(Lake, "publish", publish_spy)
    monkeypatch.setattr(jsonstat, "TASK_CELLS", 500)
    monkeypatch.setattr(ranking, "SORT_TASK_BYTES", 200_000)
    geo_codes = [f"P{i:02}" for i in range(100)]
    payloads = [make_cube({"geo": geo_codes[::-1]}, list(range(100)))] * 40
    data_dir = write_inputs(
        tmp_path,
        cube_documents=make_document_rows(make_cube({"x": ["y"]}, [1]), *payloads),
    )
    jobs.clean_cube_observations(spark, data_dir, tmp_path / "out")

    files = sorted((tmp_path / "out/clean/cube_observations.parquet").glob("part-*"))
    partitions = [parquet.read_table(file).to_pylist() for file in files]
    assert partition_counts == [9] and max(map(len, partitions)) < 1000
    assert [
        (row["geo"], row["document_id"])
        for partition in partitions
        for row in partition
    ] == [
        *itertools.product(geo_codes, range(1, 41)),
        (None, 0),
    ]


def test_every_dimension_gets_unique_columns_regardless_of_name(spark):
    names = ["STATUS", "value", "φύλο", "φύλο 1", "έτος 1", "geo", "geo_label", "..."]
    df = documents(
        spark, make_cube({name: [f"of {name}"] for name in names}, [1], status=["p"])
    )
    (row,) = decoding.build_long_table(df, max_dimensions=8).collect()
    assert list(row[4:]) == [*(f"of {name}" for name in names for _ in "ab"), 1.0, "p"]
    assert (row.dimension_status, row.dimension_geo_label) == (
        "of STATUS",
        "of geo_label",
    )
    assert len(row.asDict()) == len(row)
    with pytest.raises(ValueError, match="More than 7 dimensions"):
        decoding.build_long_table(df, max_dimensions=7)


def test_json_like_strings_are_not_parsed(spark):
    labels = {
        "index": "[2015=100]",
        "value": "{a}",
        "status": "[]",
        "dimension": '{"b": 1}',
    }
    df = documents(
        spark,
        make_cube(
            {"unit": {"index": list(labels), "label": labels}},
            [1, 2, 3, 4],
            status='["p"]',
        ),
        make_cube({"unit": {"index": ["x"], "label": '{"x": "posing"}'}}, "[1]"),
    )
    assert dict(
        collect_sorted(decoding.extract_code_lists(df), "code", "label")
    ) == labels | {"x": "x"}
    grid_rows = collect_sorted(decoding.full_grid(df), "labels", "value", "status")
    cells = [([label], value, None) for value, label in enumerate(labels.values(), 1)]
    assert grid_rows == sort_rows([*cells, (["x"], None, None)])
    for cells in (decoding.observations(df), decoding.build_long_table(df, 1)):
        assert dict(collect_sorted(cells, "unit", "unit_label")) == labels


@pytest.mark.parametrize("expand", [decoding.full_grid, decoding.observations])
def test_large_cube_expands_in_parallel_with_linear_shuffle_size(spark, expand):
    def measure_expansion(cardinality: int) -> tuple[int, int]:
        codes = [f"c{i}" for i in range(cardinality)]
        cells_df = expand(
            documents(
                spark, make_cube({"a": ["x", "y"], "b": codes}, [1] * 2 * cardinality)
            )
        )
        correct_count = F.count_if(
            F.expr(f"codes[1] = concat('c', position % {cardinality})")
        ).alias("right")
        per_partition_df = cells_df.groupBy(F.spark_partition_id()).agg(correct_count)
        counts = [row.right for row in per_partition_df.collect()]
        assert sum(counts) == 2 * cardinality
        return len(counts), shuffled_bytes(per_partition_df)

    (_, small_bytes), (num_partitions, large_bytes) = measure_expansion(
        20_000
    ), measure_expansion(40_000)
    assert num_partitions >= 6 and 1.8 < large_bytes / small_bytes < 2.2


@pytest.mark.parametrize(
    "offered, chosen",
    [
        (
            [("A", "TOTAL", "PC"), ("i_igovanys", "X", "N"), ("I_IGOVANYS", "Y", "N")],
            [1, 2],
        ),
        (
            [
                ("B", "TOTAL", "PC"),
                ("A", "X", "PC"),
                ("A", "total", "N"),
                ("a", "TOTAL", "PC"),
            ],
            [2],
        ),
        ([("A", "X", "pc_1"), ("A", "Y", "N"), ("A", "Z", "PC_2")], [0, 2]),
        ([], []),
    ],
)
def test_series_preference_applies_only_when_a_row_matches(spark, offered, chosen):
    schema = ", ".join(f"{name} string" for name in series.SERIES_COLUMNS)
    columns = ("position", "indicator_code", "breakdown_code", "unit_code")
    rows = [dict(zip(columns, (str(pos), *codes))) for pos, codes in enumerate(offered)]
    selected_df = series.select_comparable_series(make_df(spark, schema, rows))
    assert [int(pos) for (pos,) in collect_sorted(selected_df, "position")] == chosen


def test_gaps_and_trends_are_grouped_by_extra_dimensions(spark):
    years = ["2020", "2021", "2023"]
    values = [1, 2, 4, 3, 2, None, 5, 5, 5, 9, 8, 6, None, None, None, 9, None, 1]
    df = documents(
        spark,
        make_cube(
            {"sex": ["F", "M"], "geo": ["IT", "EU27_2020", "DE"], "time": years}, values
        ),
    )
    gaps_df = series.compare_to_benchmark(jobs.build_current_indicators(df, "geo"))
    gaps_2020_df = gaps_df.where("reference_period = '2020'").select(
        "position", "gap", "country_rank"
    )
    assert_same_rows(
        gaps_2020_df, [(0, -2.0, 2), (6, 2.0, 1), (9, None, 1), (15, None, 1)]
    )
    trends_df = series.fit_linear_trends(jobs.build_current_indicators(df, "time"))
    trend_lines_df = trends_df.select("first_position", "slope", "projected_value")
    assert_same_rows(trend_lines_df, [(0, 1.0, 5.0), (6, 0.0, 5.0), (9, -1.0, 5.0)])


@pytest.fixture(scope="module")
def successive(spark):
    """Return five releases of one dataset.

    In timestamp order, the document IDs are 2, 0, 3 (malformed), 1 (dimensions swapped), 4 (empty).
    """
    return documents(
        spark,
        make_cube({"geo": ["IT"], "time": ["1", "2", "3"]}, [1, 2, 3]),
        make_cube(
            {"TIME": ["2", "3", "4", "4"], "GEO": ["IT"]},
            [2, 3.5, 4, 9],
            status={"1": "r"},
        ),
        make_cube({"geo": ["IT"], "time": ["1"]}, [0]),
        "broken",
        make_cube({"geo": ["IT"]}, []),
        times=["b", "d", None, "c", "e"],
    )


def test_release_merge_is_order_independent_and_idempotent(spark, successive, tmp_path):
    for predicate in ("document_id = 1", "document_id != 0", "true"):
        merged = jobs.MergedReleases(Lake(spark, tmp_path))
        merged.merge(successive.where(predicate))
    assert collect_sorted(
        merged.table.read(), "cell_key", "value", "status", "release_count"
    ) == [
        ("geo=IT|time=1", 1.0, None, 2),
        ("geo=IT|time=2", 2.0, None, 2),
        ("geo=IT|time=3", 3.5, "r", 2),
        ("geo=IT|time=4", 4.0, None, 1),
    ]


def test_slice_pushdown_matches_filtering_the_full_cube(spark):
    rng, payloads = random.Random(5), []
    for _ in range(120):
        dimensions = {
            "geo": rng.choices(["IT", "it", "DE", "AT", None], k=rng.randint(0, 4)),
            "TIME": rng.sample(["2021", "2022", "2024-Q1", "2027", "x"], 3),
            "unit": ["a", "b"],
            "Geo": ["FR", "PL"],
        }
        dimensions = {
            name: dimensions[name]
            for name in rng.sample(list(dimensions), rng.randint(2, 4))
        }
        sparse_values = {
            str(rng.randrange(-3, 60)): rng.choice([1, "2", None]) for _ in range(40)
        }
        encodings = [sparse_values, list(range(rng.randrange(50)))]
        payloads.append(
            make_cube(dimensions, rng.choice(encodings), status=rng.choice(encodings))
        )
    df = documents(spark, *payloads)
    expected = collect_sorted(decoding.filter_observations(decoding.observations(df)))
    assert len(expected) > 50
    assert (
        collect_sorted(
            decoding.observations(df, where=decoding.build_geo_time_filters())
        )
        == expected
    )


def test_slice_pushdown_shuffles_and_expands_only_matching_cells(spark):
    def measure_slice(num_excluded_geos: int) -> tuple[int, int]:
        geo_codes = ["IT", *(f"X{i}" for i in range(num_excluded_geos))]
        dimensions = {
            "unit": list(map(str, range(500))),
            "geo": geo_codes,
            "time": ["2020", "2023"],
        }
        df = documents(spark, make_cube(dimensions, [1] * (1000 * len(geo_codes))))
        cells_df = decoding.observations(df, where=decoding.build_geo_time_filters())
        return len(cells_df.collect()), shuffled_bytes(cells_df)

    (small_count, small_bytes), (large_count, large_bytes) = measure_slice(
        0
    ), measure_slice(49)
    assert small_count == large_count == 500 and large_bytes < 1.1 * small_bytes
