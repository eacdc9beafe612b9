"""Tests for the raw layer and for CSV, Parquet and JSON imports, using synthetic files."""

import csv
import hashlib
import io
import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.operators.provenance import require_valid_statuses
from civiclake.plans import imports, provenance
from civiclake.sources.files import Folder, scan_files, unpack_files
from civiclake.sources.manifests import parse_manifests
from civiclake.sources.tables import read_table
from tests.support import make_df, sort_rows, read_input, collect_sorted, write_inputs

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def make_archive_rows(files: dict[str, bytes]) -> list[tuple]:
    return [(path, "source", NOON, content) for path, content in files.items()]


def parquet_bytes(**columns) -> bytes:
    buffer = io.BytesIO()
    parquet.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def test_special_paths_round_trip_without_path_traversal(spark, tmp_path):
    paths = [
        "plain.csv",
        "a b/è [1]*.CSV",
        "../up",
        "/root",
        "_x/.y",
        "c:d",
        "100%3A%.gz",
        "k=v/f",
    ]
    files = {path: path.encode() for path in paths}
    files |= dict.fromkeys(["none", "one/_none", "one/two/three/none"], b"")
    folder = unpack_files(
        make_df(spark, "landed_files", make_archive_rows(files)),
        str(tmp_path / "zone {1}"),
    )
    assert dict(collect_sorted(scan_files(spark, folder), "path", "content")) == files
    assert collect_sorted(scan_files(spark, folder, ["csv"]), "path") == [
        (paths[1],),
        (paths[0],),
    ]
    assert os.listdir(tmp_path) == ["zone {1}"]


def test_landing_stores_valid_files_and_reuses_fresh_ones(spark, tmp_path):
    output_dir = tmp_path / "out"

    def land_files(files: dict[str, bytes], **options) -> dict[str, bool]:
        data_dir = write_inputs(
            tmp_path / "in", landed_files=make_archive_rows(files), source_catalogue=[]
        )
        result = provenance.land_raw_files(spark, data_dir, output_dir, **options)
        for path, digest in collect_sorted(
            result.where("verdict = 'accepted'"), "path", "sha256"
        ):
            assert (
                hashlib.sha256((output_dir / "raw" / path).read_bytes()).hexdigest()
                == digest
            )
        manifest_df = read_table(spark, output_dir / "manifests/raw_files.json")
        assert "checked_at" in manifest_df.columns
        return dict(collect_sorted(manifest_df, "path", "reused"))

    files = {
        "same.csv": b"1",
        "old.csv": b"2",
        "edited.csv": b"3",
        "d/acts.JSON": b"null",
    }
    assert land_files(files) == dict.fromkeys(files, False)

    eight_days_ago = time.time() - 8 * 86400
    os.utime(output_dir / "raw/old.csv", (eight_days_ago, eight_days_ago))
    files |= {
        "edited.csv": b"4",
        "d/acts.JSON": b"[1] junk",
        "new.csv": b"",
        "bad.json": b'"\xff"',
    }
    expected_reuse = {
        "same.csv": True,
        "old.csv": False,
        "edited.csv": False,
        "d/acts.JSON": False,
    }
    assert land_files(files) == expected_reuse
    assert (output_dir / "raw/d/acts.JSON").read_bytes() == b"null"
    assert sorted(os.listdir(output_dir / "raw")) == [
        "d",
        "edited.csv",
        "old.csv",
        "same.csv",
    ]
    assert collect_sorted(
        read_table(spark, output_dir / "quarantine/landed_files.parquet")
    ) == [
        ("bad.json", "invalid_json"),
        ("d/acts.JSON", "invalid_json"),
        ("new.csv", "empty"),
    ]
    assert not any(land_files(files, force=True).values())
    assert set(land_files({"later.csv": b"5"})) == {*expected_reuse, "later.csv"}


def test_landing_handles_file_and_folder_name_collisions(spark, tmp_path):
    batches = [
        {"s/a": b"1", "s/a/b.csv": b"2", "t/u/v": b"3"},
        {"t": b"4", "t/u/v/w": b"5"},
    ]
    batches.append({"s/a": b"6", "s/a/b.csv": b"7", "100%00": b"8"})
    for files in batches:
        data_dir = write_inputs(
            tmp_path / "in", landed_files=make_archive_rows(files), source_catalogue=[]
        )
        assert provenance.land_raw_files(spark, data_dir, tmp_path).count() == len(
            files
        )
    expected = batches[0] | batches[1] | batches[2]
    stored_files = collect_sorted(
        scan_files(spark, tmp_path / "raw"), "path", "content"
    )
    assert stored_files == sort_rows(expected.items())
    manifest = collect_sorted(
        read_table(spark, tmp_path / "manifests/raw_files.json"), "path", "stored_as"
    )
    assert {
        path: (tmp_path / "raw" / name).read_bytes() for path, name in manifest
    } == expected


def test_lists_wide_directory_tree_and_reads_only_matching_files(spark, tmp_path):
    files = {f"{i}/{j}/f.txt": b"x" * j for i in range(40) for j in range(3)}
    folder = Folder(
        spark,
        unpack_files(
            make_df(spark, "landed_files", make_archive_rows(files)), str(tmp_path)
        ),
    )
    assert dict(collect_sorted(folder.listing, "path", "size")) == {
        path: len(files[path]) for path in files
    }
    content_df = folder.read(folder.listing, F.col("path") == "7/2/f.txt").dropna()
    assert collect_sorted(content_df, "path", "content") == [("7/2/f.txt", b"xx")]


def test_procedure_import_resolves_columns_by_name(spark, tmp_path):
    ragged_csv = (
        '\ufefffee_eur,extra,procedure_id\r\n" 1,5""\r\n€",x,007,y\r\n\r\nN/A\r\n'
    )
    files = {
        "a.CSV": ragged_csv.encode(),
        "b.parquet": parquet_bytes(
            fee_eur=["N/A", ""], procedure_id=[8, None], extra=[1, 2]
        ),
        "header.csv": b"procedure_id\n",
        "page.csv": b"<html>\nService paused",
        "cut.csv": b'procedure_id\n1\n"2',
        "latin.csv": b"procedure_id\n\xe8",
        "cut.parquet": parquet_bytes(procedure_id=["1"])[:-9],
        "other.parquet": parquet_bytes(PROCEDURE_ID=["1"]),
        "empty.csv": b"",
        "page.html": b"<html>",
        "acts.json": b"[]",
    }
    data_dir = write_inputs(tmp_path, landed_files=make_archive_rows(files))
    imported_df = imports.import_procedure_files(spark, data_dir, tmp_path / "out")
    assert collect_sorted(
        imported_df, "path", "procedure_id", "fee_eur", "life_event"
    ) == [
        ("a.CSV", "007", ' 1,5"\r\n€', None),
        ("a.CSV", None, None, None),
        ("b.parquet", "8", "N/A", None),
        ("b.parquet", None, "", None),
    ]
    quarantine_df = read_table(
        spark, tmp_path / "out/quarantine/procedure_files.parquet"
    )
    assert dict(collect_sorted(quarantine_df)) == {
        **dict.fromkeys(["cut.csv", "latin.csv", "cut.parquet"], "unreadable"),
        **dict.fromkeys(["page.csv", "other.parquet"], "no_procedure_id_column"),
        "empty.csv": "empty",
        "page.html": "unsupported_extension",
    }


def test_procedures_round_trip_through_landing_folder(spark, tiny_dir, tmp_path):
    records = read_input(tiny_dir, "administrative_procedures")
    with open(tmp_path / "all.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, schemas.PROCEDURE_FIELDS[::-1])
        writer.writeheader()
        writer.writerows(records)
    expected = [
        [None if text in presets.NULL_TOKENS else text for text in record.values()]
        for record in records
    ]
    imported_df = imports.import_procedure_files(spark, tiny_dir, landing_dir=tmp_path)
    assert collect_sorted(imported_df.drop("path")) == sort_rows(expected)


def test_act_import_accepts_or_quarantines_entire_files(spark, tmp_path):
    act = b'{"act_id": "\\u00e8", "act_year": 2004, "status": true, "title": "", "ACT_TYPE": "x"}'
    wrong_shapes = [
        act,
        b"[" + act + b", 1]",
        b"[null, " + act + b"]",
        b"[[" + act + b"]]",
    ]
    malformed = [b"[" + act, b"[" + act + b"] again", b'[{"title": "\xff"}]']
    files = {
        "good.JSON": b" [" + act + b",\n" + act + b", {}]",
        "none.json": b"[]",
        "0.json": b"",
    }
    files |= {f"shape{i}.json": content for i, content in enumerate(wrong_shapes)}
    files |= {f"syntax{i}.json": content for i, content in enumerate(malformed)}
    data_dir = write_inputs(tmp_path, landed_files=make_archive_rows(files))

    imported_df = imports.import_act_files(spark, data_dir, tmp_path / "out")
    assert collect_sorted(
        imported_df, "act_id", "act_year", "status", "title", "act_type"
    ) == [
        ("è", "2004", "true", "", None),
        ("è", "2004", "true", "", None),
        (None,) * 5,
    ]
    quarantine_df = read_table(spark, tmp_path / "out/quarantine/act_files.parquet")
    reasons = [reason for _, reason in collect_sorted(quarantine_df)]
    assert reasons == ["empty"] + ["not_an_array_of_objects"] * 4 + ["invalid_json"] * 3


def test_manifest_fields_with_wrong_json_type_parse_as_null(spark):
    bodies = [
        '{"retrieved_at": "x", "retrieved_at": "\\u00a0y ", "sha256": "", "checked_at": 5,'
        ' "downloaded": false, "content_length": 12, "http_status": 200}',
        '{"nested": {"sha256": "x"}, "downloaded": "true", "content_length": "12",'
        ' "http_status": 200.5, "retrieved_at": ["x"]}',
        '{"http_status": 200} junk',
        '[{"http_status": 200}]',
        "null",
    ]
    parsed_df = parse_manifests(
        make_df(spark, "id long, body string", enumerate(bodies))
    )
    assert collect_sorted(parsed_df) == [
        (0, True, "y", None, None, False, 12, 200),
        (1, True, *[None] * 6),
        *((i, False, *[None] * 6) for i in (2, 3, 4)),
    ]


def test_act_import_preserves_numeric_literals(spark, tmp_path):
    numbers = ["1.50", "1e3", "12345678.5", "-0", "-2.0E-3", "0." + "1" * 40, "7"]
    other_fields = r'"title": "\": 1.50 \\", "other": -Infinity, "status": [1, "2"]'
    acts = ", ".join(
        f'{{{other_fields}, "act_number" : {number}}}' for number in numbers
    )
    long_json = f'[{{"title": "{"ab\\n" * 50_000}", "act_number": 1.0}}]'
    files = {"a.json": f"[{acts}]".encode(), "long.json": long_json.encode()}
    imported_df = imports.import_act_files(
        spark, write_inputs(tmp_path, landed_files=make_archive_rows(files))
    )
    expected = [(number, '": 1.50 \\', '[1,"2"]') for number in numbers]
    expected.append(("1.0", "ab\n" * 50_000, None))
    assert collect_sorted(imported_df, "act_number", "title", "status") == sort_rows(
        expected
    )


def test_file_exactly_seven_days_old_is_fresh(spark, tmp_path):
    week = timedelta(days=7)
    files = [
        ("edge", "s", NOON - week, b"1"),
        ("future", "s", NOON + week, b"1"),
        ("stale", "s", NOON - week - timedelta(microseconds=1), b"1"),
        ("void", "s", NOON, b""),
    ]
    data_dir = write_inputs(
        tmp_path, landed_files=files, download_manifests=[(1, "s", "wanted", NOON, "")]
    )
    refresh_flags = collect_sorted(
        provenance.file_freshness(spark, data_dir, NOON), "path", "needs_refresh"
    )
    assert [path for path, needs_refresh in refresh_flags if needs_refresh] == [
        "stale",
        "void",
        "wanted",
    ]
    forced_df = provenance.file_freshness(spark, data_dir, NOON, force=True)
    assert collect_sorted(forced_df, "needs_refresh") == [(True,)] * 5


def test_invalid_statuses_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    statuses = {"a": "active", "b": None, "c": "retired", "d": "Active"}
    catalogue = [
        {"source_id": name, "status": status} for name, status in statuses.items()
    ]
    data_dir = write_inputs(tmp_path, source_catalogue=catalogue)
    with pytest.raises(ValueError, match=r"\['Active', 'retired'\]"):
        provenance.build_source_inventory(
            spark, data_dir, tmp_path / "out", strict=True
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(ValueError, match=r"\['Active'\] and 1 more"):
        require_valid_statuses(make_df(spark, "source_catalogue", catalogue), named=1)

    provenance.build_source_inventory(spark, data_dir, tmp_path / "out")
    inventory_df = read_table(spark, tmp_path / "out/processed/source_inventory.csv")
    assert collect_sorted(inventory_df, "source_id") == [("a",), ("b",)]
    quarantine_df = read_table(spark, tmp_path / "out/quarantine/sources.parquet")
    assert collect_sorted(quarantine_df) == [("c", "retired"), ("d", "Active")]
