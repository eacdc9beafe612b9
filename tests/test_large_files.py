"""Tests that reading files in splits matches parsing them whole with the standard library.

All files are synthetic, and many are deliberately corrupted. Tiny splits simulate large files.
"""

import csv
import hashlib
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake.sources import pieces
from civiclake.sources.deliveries import Deliveries
from civiclake.sources.files import Folder
from civiclake.sources.row_groups import split_parquet_files
from civiclake.sources.tables import read_table
from tests.support import sort_rows, get_physical_plan, collect_sorted

FIELDS = ["id", "note"]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def make_deliveries(spark, folder, files: dict[str, bytes]) -> Deliveries:
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return Deliveries.of(Folder(spark, folder))


def collect_records_by_file(decoded) -> dict[str, list | None]:
    """Map each file path to its ordered records, or to None if the file was rejected."""
    records_by_file = {path: None for path, _ in collect_sorted(decoded.refused)}
    for row in decoded.records.orderBy("path", "place").collect():
        records_by_file.setdefault(row.path, []).append((row.id, row.note))
    return records_by_file


def random_edge_case_text(rng: random.Random) -> str:
    parts = ["a", "7", " ", "è😀", ",", '"', "\n", "\r\n", "\\", "},{", "]", "\0"]
    return "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 8, 40])))


def maybe_corrupt(content: bytes, rng: random.Random) -> bytes:
    pos = rng.randrange(len(content))
    noise = rng.choice([b'"', b",", b"\xff", b"]", b"\\", b"\n", b"1", b""])
    return rng.choice(
        [content, content, content[:pos], content[:pos] + noise + content[pos + 1 :]]
    )


def random_csv_file(rng: random.Random) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
    writer.writerow(rng.sample(["id", "note", "two\nlines"], rng.choice([2, 3, 3])))
    for _ in range(rng.randrange(12)):
        writer.writerow(random_edge_case_text(rng) for _ in range(rng.randint(1, 4)))
        buffer.write(rng.choice(["", "", '5" disk,12"\n']))
    return maybe_corrupt(
        (rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()).encode(), rng
    )


def reference_parse_csv(content: bytes) -> list | None:
    try:
        buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
        header, *rows = filter(None, csv.reader(buffer, strict=True))
    except (csv.Error, ValueError):
        return None
    if "id" not in header:
        return None
    return [
        tuple(dict(zip(header, row)).get(name) or None for name in FIELDS)
        for row in rows
    ]


def random_json_file(rng: random.Random) -> bytes:
    def random_record() -> str:
        note = json.dumps(random_edge_case_text(rng), ensure_ascii=False)
        nested = json.dumps(
            [{"a": [1, {}], "b": random_edge_case_text(rng)}] * rng.randrange(3)
        )
        number = rng.choice(["1.50", "-0", "1e3", "12", "null"])
        return f'{{"id": {number}, "more": {nested},\n"note": {note}}}'

    records = rng.choice([",", " ,\n "]).join(
        random_record() for _ in range(rng.randrange(8))
    )
    return maybe_corrupt(f" [{records}]\n".encode(), rng)


def reference_parse_json(content: bytes) -> list | None:
    records = json.loads(content.decode(), parse_int=str, parse_float=str)
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return [tuple(map(record.get, FIELDS)) for record in records]
    return None


@pytest.mark.parametrize("piece_bytes", [13, 1 << 20])
def test_csv_records_match_reference_for_any_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    files = {f"{seed}.csv": random_csv_file(random.Random(seed)) for seed in range(250)}
    expected = {name: reference_parse_csv(content) for name, content in files.items()}
    assert 40 < list(expected.values()).count(None) < 150
    actual = collect_records_by_file(
        make_deliveries(spark, tmp_path, files).tabular_records(FIELDS, "id", [""])
    )
    assert actual == {
        name: records for name, records in expected.items() if records != []
    }


@pytest.mark.parametrize("piece_bytes", [11, 1 << 20])
def test_json_array_records_match_reference_for_any_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    items = ", ".join(['{"id": 1}'] * 9)
    padding = " " * 30
    cases = [
        f"[{items}{padding},{padding}]",
        f"[{padding},{items}]",
        f"[{items}],[{items}]",
    ]
    cases += [f"[{items}, 1, {items}]", f'"{padding}"', f"[{items}}}"]
    cases += [f'{{"a": [{items}], "b": [{items}]}}', f'[{items}, {{"id": +INF}}]']
    cases += [
        f'[{items}, {{"id": tru, "note": "x"}}]',
        f'[{{"note": "\\q", "id": 1}}, {items}]',
    ]
    contents = [
        *(random_json_file(random.Random(seed)) for seed in range(250)),
        *map(str.encode, cases),
    ]
    files = {f"{i}.json": content for i, content in enumerate(contents)}
    expected, verdicts = {}, {}
    for name, content in files.items():
        try:
            expected[name], verdicts[name] = reference_parse_json(content), "accepted"
        except ValueError:
            expected[name], verdicts[name] = None, (
                "invalid_json" if content else "empty"
            )
    deliveries = make_deliveries(spark, tmp_path, files)
    actual = collect_records_by_file(deliveries.json_records(FIELDS))
    assert actual == {
        name: records for name, records in expected.items() if records != []
    }
    assert collect_sorted(
        deliveries.inspect(), "path", "verdict", "sha256"
    ) == sort_rows(
        (name, verdicts[name], hashlib.sha256(files[name]).hexdigest())
        for name in files
    )


def test_large_parquet_files_are_read_by_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "PIECE_BYTES", 200)
    padding = [random.Random(seed).randbytes(200) for seed in range(50)]
    table = pa.table({"other": padding, "note": ["a", None] * 25, "id": range(50)})

    def to_parquet_bytes(arrow_table: pa.Table) -> bytes:
        parquet.write_table(arrow_table, buffer := io.BytesIO(), row_group_size=7)
        return buffer.getvalue()

    valid_bytes = to_parquet_bytes(table)
    offset = (
        parquet.read_metadata(io.BytesIO(valid_bytes))
        .row_group(3)
        .column(2)
        .data_page_offset
    )
    files = {
        "sound.parquet": valid_bytes,
        "no_rows.parquet": to_parquet_bytes(table[:0]),
        "no_key.parquet": to_parquet_bytes(table.drop_columns("id")),
        "cut.parquet": valid_bytes[:-20],
        "spoiled.parquet": valid_bytes[:offset]
        + b"\xff" * 9
        + valid_bytes[offset + 9 :],
        "tiny.parquet": b"PAR1",
    }
    deliveries = make_deliveries(spark, tmp_path, files)
    splits_df = split_parquet_files(
        deliveries.folder, deliveries.entries.where("path = 'sound.parquet'")
    )
    assert 1 < splits_df.count() < 8
    actual = collect_records_by_file(deliveries.tabular_records(FIELDS, "id"))
    assert actual.pop("sound.parquet") == [
        (str(i), None if i % 2 else "a") for i in range(50)
    ]
    assert actual == dict.fromkeys(list(files)[2:])


@pytest.mark.parametrize("extension", ["csv", "json"])
def test_single_file_is_distributed_across_tasks_in_bounded_splits(
    spark, tmp_path, settings, extension
):
    records = [{"id": f"{i:05}", "note": f'two\n"lines", {i}'} for i in range(5000)]
    path = tmp_path / f"large.{extension}"
    with open(path, "w", newline="") as file:
        if extension == "json":
            json.dump(records, file)
        else:
            csv.writer(file).writerows(
                [FIELDS, *(record.values() for record in records)]
            )
    settings({MAX_PARTITION_BYTES_KEY: "20000"})
    folder = Folder(spark, path)
    splits_df = pieces.split_text_files(
        folder, folder.listing, getattr(pieces, extension.upper())
    )
    partition_ids, sizes = zip(
        *splits_df.select(F.spark_partition_id(), F.length("content")).collect()
    )
    assert len(set(partition_ids)) >= min(4, folder.tasks) and max(sizes) < 20_200
    df = read_table(spark, path)
    assert df.toArrow().to_pylist() == records and "hadoop_file" in get_physical_plan(
        df
    )


def test_csv_without_quoted_line_breaks_is_split_by_spark(spark, tmp_path, settings):
    path = tmp_path / "large.csv"
    path.write_text("id,note\n" + "".join(f'{i:05},"a,""b"""\n' for i in range(5000)))
    settings({MAX_PARTITION_BYTES_KEY: "20000"})
    df = read_table(spark, path)
    assert df.rdd.getNumPartitions() >= 4 and "Scan csv" in get_physical_plan(df)
    assert collect_sorted(df) == [(f"{i:05}", 'a,"b"') for i in range(5000)]


@pytest.mark.parametrize("extension", ["csv", "json"])
def test_schema_is_inferred_from_all_splits(
    spark, settings, monkeypatch, tmp_path, extension
):
    records = [
        {"id": i, "fee": i, "note": f"line\n{i}", "late": None} for i in range(300)
    ]
    records.append({"id": 2**40, "fee": 0.5, "note": "last", "late": True})
    with open(path := tmp_path / f"fees.{extension}", "w", newline="") as file:
        if extension == "json":
            json.dump(records, file)
        else:
            csv.writer(file).writerows(
                [records[0], *(record.values() for record in records)]
            )
    unsplit_df = read_table(spark, path, inferSchema=True)
    settings({MAX_PARTITION_BYTES_KEY: "500"})
    monkeypatch.setattr(
        type(spark.read), "load", lambda *_, **__: pytest.fail("read as one file")
    )
    split_df = read_table(spark, path, inferSchema=True)
    assert split_df.dtypes == unsplit_df.dtypes
    assert [row.asDict() for row in split_df.collect()] == records


@pytest.mark.parametrize(
    "extension, schema",
    [("csv", None), ("json", None), ("csv", "id int, year string, note string")],
)
def test_large_files_in_partitioned_table_are_split(
    spark, settings, tmp_path, extension, schema
):
    records = [{"id": i, "note": f"line\n{i}"} for i in range(100)]
    path = tmp_path / f"fees.{extension}"
    places = [
        "Valle d%27Aosta",
        "a+b%2F%252F",
        "100%",
        "è",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    for i, place in enumerate(places):
        (partition_dir := path / f"year=0{i}" / f"_place={place}").mkdir(parents=True)
        with open(partition_dir / f"{i}.{extension}", "w", newline="") as file:
            if extension == "json":
                json.dump(records, file)
            else:
                csv.writer(file).writerows(
                    [FIELDS, *(record.values() for record in records)]
                )
    unsplit_df = read_table(spark, path, schema)
    settings({MAX_PARTITION_BYTES_KEY: "500"})
    split_df = read_table(spark, path, schema)
    assert "hadoop_file" in get_physical_plan(
        split_df
    ) and "hadoop_file" not in get_physical_plan(unsplit_df)
    assert split_df.dtypes == unsplit_df.dtypes and collect_sorted(
        split_df
    ) == collect_sorted(unsplit_df)


def test_path_glob_filter_applies_to_large_tables(spark, settings, tmp_path):
    (path := tmp_path / "notes.json").mkdir()
    for name in ("wanted", "other"):
        (path / f"{name}.json").write_text(json.dumps([{"note": name}] * 100))
    settings({MAX_PARTITION_BYTES_KEY: "500"})
    assert (
        collect_sorted(read_table(spark, path, pathGlobFilter="w*"))
        == [("wanted",)] * 100
    )
