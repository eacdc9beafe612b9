"""Tests for stable ordering, atomic table overwrites and releases, using synthetic input files."""

import csv
import hashlib
import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake import presets, schemas, storage
from civiclake.operators.common.ranking import sort_nulls_last
from civiclake.plans import imports, legal
from civiclake.sources import releases, tables
from civiclake.sources.lake import (
    LEGAL_ACTS,
    LEGAL_PROVISIONS,
    PARQUET_AND_CSV,
    Dataset,
    Lake,
)
from civiclake.sources.tables import list_previous_paths, read_table, write_table
from tests.support import sort_rows, read_input, collect_sorted

BOTH_FORMATS = Dataset("t", "clean", PARQUET_AND_CSV, ("key",))
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def fail_on_csv(rows, path, *rest, save=tables.save_table):
    if path.endswith(".csv"):
        raise OSError("disk full")
    save(rows, path, *rest)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_sort_preserves_file_order_for_ties_across_partition_counts(
    spark, tmp_path, settings, file_format
):
    # Spark schedules the largest file first, which here is the last in file order.
    rows = [{"id": f"{i:04}", "key": [None, "b", "a"][i % 3]} for i in range(600)]
    (source_dir := tmp_path / f"in.{file_format}").mkdir()
    for i, chunk in enumerate([rows[:50], rows[50:200], rows[200:]]):
        df = pa.Table.from_pylist(chunk).to_pandas()
        getattr(df, f"to_{file_format}")(source_dir / f"{i}.{file_format}", index=False)
    expected = sorted(rows, key=lambda row: row["key"] or "z")
    for num_partitions in (1, 7):
        settings(NO_COALESCING | {"spark.sql.shuffle.partitions": str(num_partitions)})
        df = read_table(spark, source_dir)
        df = df.repartition(num_partitions + 2) if file_format == "parquet" else df
        assert sort_nulls_last(df, ["key"]).toArrow().to_pylist() == expected
    Lake(spark, tmp_path).publish(BOTH_FORMATS, df)
    part_files = sorted(tmp_path.glob("clean/t.parquet/part-*"))
    assert (
        len(part_files) > 3 and parquet.read_table(part_files).to_pylist() == expected
    )


def test_sort_is_stable_for_computed_dataframe(spark, settings):
    settings(NO_COALESCING)
    df = spark.range(300).orderBy(F.desc("id")).withColumn("key", F.col("id") % 2)
    ids = [row.id for row in sort_nulls_last(df, ["key"]).collect()]
    assert ids == [*range(298, -1, -2), *range(299, 0, -2)]


def test_published_legal_tables_are_stably_sorted(spark, sample_dir, tmp_path):
    legal.screen_legal_provisions(spark, sample_dir, tmp_path)
    for dataset in (LEGAL_PROVISIONS, LEGAL_ACTS):
        expected = read_input(sample_dir, dataset.name)
        expected.sort(
            key=lambda row: [(row[key] is None, row[key]) for key in dataset.order]
        )
        part_files = sorted(tmp_path.glob(f"clean/{dataset.name}.parquet/part-*"))
        assert (
            parquet.read_table(part_files, columns=list(expected[0])).to_pylist()
            == expected
        )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = tmp_path / "t.parquet"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="halfway"):
        write_table(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('halfway')) id"),
            path,
        )
    assert parquet.read_table(path).num_rows == read_table(spark, path).count() == 3
    write_table(read_table(spark, path).where("id > 0"), path)
    assert parquet.read_table(path).num_rows == 2
    assert [
        read_table(spark, prev).count() for prev in list_previous_paths(spark, path)
    ] == [3]


def test_interrupted_publish_is_atomic_across_formats(spark, tmp_path, monkeypatch):
    lake = Lake(spark, tmp_path)
    real_move = storage.move

    def publish(key: int) -> None:
        lake.publish(
            BOTH_FORMATS, spark.range(key, key + 1, numPartitions=1).toDF("key")
        )

    def read_published_keys() -> list[int]:
        paths = (
            lake.path(BOTH_FORMATS, file_format) for file_format in PARQUET_AND_CSV
        )
        return [
            row.key
            for path in paths
            for row in read_table(spark, path, "key long").collect()
        ]

    publish(0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "save_table", fail_on_csv)
        publish(-1)
    assert read_published_keys() == [0, 0]
    for num_moves in range(4):
        allowed_moves = iter(range(num_moves))
        with monkeypatch.context() as patch, pytest.raises(StopIteration):
            patch.setattr(
                storage, "move", lambda *args: (next(allowed_moves), real_move(*args))
            )
            publish(10 + num_moves)
        assert read_published_keys() == [10 + num_moves] * 2
        publish(20 + num_moves)
        assert read_published_keys() == [20 + num_moves] * 2
        assert collect_sorted(lake.previous(BOTH_FORMATS)) == [(10 + num_moves,)]


def write_delivery(
    folder, name: str, days_before_interim: float, lines: list[str]
) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "\n".join(["procedure_id,territorial_code,procedure_type", *lines])
    )
    modified_at = presets.INTERIM_RELEASE - timedelta(days=days_before_interim)
    os.utime(folder / name, (0, modified_at.timestamp()))


def test_releases_are_sorted_track_lineage_and_recover_from_failure(
    spark, tmp_path, settings, monkeypatch
):
    settings(NO_COALESCING | {"spark.sql.shuffle.partitions": "3"})
    landing_dir = tmp_path / "zone"
    lake = Lake(spark, tmp_path / "out")
    write_delivery(landing_dir, "_old.csv", 8, ["9,,a", "8,01,a", "7,01,a", "7,01,a"])
    write_delivery(landing_dir, ".week.csv", 7, ["6,01,", "5,01,a"])
    write_delivery(landing_dir, "edge.csv", 0, ["4,00,z"])
    write_delivery(landing_dir, "Late.csv", -40, ["3,01,a"])
    store = imports.ProcedureCatalogue(lake).releases

    def fail_in_second_release(rows, path):
        (fail_on_csv if store.count() else tables.save_table)(rows, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(releases, "save_table", fail_in_second_release)
        imports.publish_procedure_releases(spark, tmp_path, lake.root, landing_dir)
    assert (
        store.count() == 1
        and store.read().count() == store.read(None, "csv").count() == 6
    )

    ordered_ids = {1: "587769", 2: "45387769"}
    fresh_ids = {1: "56", 2: "3"}
    expected = sort_rows(
        (
            release,
            file_format,
            position,
            procedure_id,
            procedure_id in fresh_ids[release],
        )
        for release, procedure_ids in ordered_ids.items()
        for file_format in PARQUET_AND_CSV
        for position, procedure_id in enumerate(procedure_ids, 1)
    )
    for _ in range(2):
        result_df = imports.publish_procedure_releases(
            spark, tmp_path, lake.root, landing_dir
        )
        columns = (
            "release_number",
            "file_format",
            "position",
            "procedure_id",
            "is_fresh",
        )
        assert collect_sorted(result_df, *columns) == expected
    assert store.count() == 2 and len(store.versions.superseded()) == 1

    part_files = sorted(tmp_path.joinpath(store.path(2, "csv")).glob("part-*"))
    csv_rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(part_files) > 1 and [int(row["position"]) for row in csv_rows] == [
        *range(1, 9)
    ]
    contents = {
        name: (landing_dir / name).read_bytes() for name in (".week.csv", "_old.csv")
    }
    assert collect_sorted(store.deliveries(1), "path", "content_length", "sha256") == [
        (name, len(body), hashlib.sha256(body).hexdigest())
        for name, body in contents.items()
    ]


def test_empty_release_has_all_columns(spark, tmp_path):
    (landing_dir := tmp_path / "zone").mkdir()
    assert imports.publish_procedure_releases(
        spark, tmp_path, tmp_path, landing_dir
    ).isEmpty()
    store = imports.ProcedureCatalogue(Lake(spark, tmp_path)).releases
    for file_format in PARQUET_AND_CSV:
        columns = read_table(spark, store.path(2, file_format)).columns
        assert columns == ["path", *schemas.PROCEDURE_FIELDS, "position"]
