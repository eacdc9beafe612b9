"""Tests that importing a folder incrementally matches a full reload. All files are synthetic."""

import hashlib
import json
import os

import pytest

from civiclake import storage
from civiclake.plans import imports
from civiclake.sources.deliveries import Deliveries
from civiclake.sources.files import Folder
from civiclake.sources.lake import Lake
from civiclake.sources.ledger import IncrementalImport
from tests.support import sort_rows, collect_sorted
from tests.test_landing import WORKBOOK_BYTES


def make_acts_json(*ids: str) -> bytes:
    return json.dumps([{"act_id": act_id} for act_id in ids]).encode()


@pytest.fixture
def zone(tmp_path_factory):
    """Return a factory that creates a landing folder from {name: (content, mtime in seconds)}."""

    def make_landing_folder(files: dict[str, tuple[bytes, int]]) -> str:
        folder = tmp_path_factory.mktemp("zone")
        for name, (content, mtime) in files.items():
            (folder / name).write_bytes(content)
            os.utime(folder / name, (mtime, mtime))
        return str(folder)

    return make_landing_folder


def test_manifest_reads_only_files_with_changed_size_or_mtime(spark, tmp_path, zone):
    def update_manifest(files: dict, **options) -> list[tuple]:
        result_df = imports.update_file_manifest(
            spark, tmp_path, tmp_path, zone(files), **options
        )
        return collect_sorted(result_df, "path", "change", "sha256", "verdict")

    def digest(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    update_manifest(
        dict.fromkeys(
            ["broken.json", "gone.json", "sly.json", "touched.json"], (b"[1]", 1)
        )
    )
    files = {
        "broken.json": (b"[1,", 2),
        "sly.json": (b"[2,", 1),
        "touched.json": (b"[1]", 2),
    }
    files["void.csv"] = (b"", 2)
    assert update_manifest(files) == [
        ("broken.json", "changed", digest(b"[1,"), "invalid_json"),
        ("gone.json", "removed", None, None),
        ("sly.json", "unchanged", digest(b"[1]"), "accepted"),
        ("touched.json", "touched", digest(b"[1]"), "accepted"),
        ("void.csv", "added", digest(b""), "empty"),
    ]
    assert update_manifest(files, rehash=True) == [
        ("broken.json", "unchanged", digest(b"[1,"), "invalid_json"),
        ("sly.json", "changed", digest(b"[2,"), "invalid_json"),
        ("touched.json", "unchanged", digest(b"[1]"), "accepted"),
        ("void.csv", "unchanged", digest(b""), "empty"),
    ]


def test_incremental_import_tracks_changes_and_decodes_only_new_content(
    spark, tmp_path, zone, monkeypatch
):
    decoded_batches = []

    def decode(deliveries: Deliveries):
        decoded_batches.append(
            [path for (path,) in collect_sorted(deliveries.entries, "path")]
        )
        return deliveries.json_records(["act_id"])

    table = IncrementalImport(spark, tmp_path, decode)

    def sync_and_verify(files: dict) -> dict[str, tuple]:
        report_df = table.sync(Deliveries.of(Folder(spark, zone(files))))
        valid_files = {
            name: json.loads(text) for name, (text, _) in files.items() if text != b"["
        }
        expected = [
            (name, act["act_id"]) for name, acts in valid_files.items() for act in acts
        ]
        assert collect_sorted(table.read()) == sort_rows(expected)
        return {
            row.path: (row.change, row.row_count, row.reason)
            for row in report_df.collect()
        }

    files = {
        "a.json": (make_acts_json("1", "1", "2"), 1),
        "b.json": (make_acts_json("3"), 1),
        "c.json": (b"[", 1),
    }
    assert sync_and_verify(files)["c.json"] == ("added", 0, "invalid_json")
    assert sync_and_verify(files)["c.json"] == ("unchanged", 0, "invalid_json")
    assert os.listdir(tmp_path) == ["000000001"]

    files |= {
        "a.json": (make_acts_json("1", "1", "2"), 2),
        "b.json": (make_acts_json("4", "5"), 2),
    }
    rows_before = collect_sorted(table.read())
    original_touch = storage.touch

    def fail_on_commit_marker(spark, path: str) -> None:
        if path.endswith("_COMMITTED"):
            raise OSError("stopped")
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "touch", fail_on_commit_marker)
        sync_and_verify(files)
    assert collect_sorted(table.read()) == rows_before
    assert sync_and_verify(files)["a.json"] == ("touched", 3, None)
    assert table.unused_folders() == [f"{tmp_path}/000000002"]
    assert decoded_batches == [["a.json", "b.json", "c.json"], ["b.json"], ["b.json"]]


def test_run_with_mostly_deleted_rows_is_compacted(spark, tmp_path, zone, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = IncrementalImport(
        spark, tmp_path, lambda files: files.json_records(["act_id"])
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    retained_files = {"stays.json": (make_acts_json("1"), 1)}
    for files in (
        retained_files | {"goes.json": (make_acts_json("2", "3"), 1)},
        retained_files,
    ):
        report_df = table.sync(Deliveries.of(Folder(spark, zone(files))))
    assert collect_sorted(report_df, "change", "row_count") == [
        ("removed", 0),
        ("unchanged", 1),
    ]
    assert collect_sorted(table.read()) == [("stays.json", "1")]
    assert table.unused_folders() == [f"{tmp_path}/000000001"]
    table.sync(Deliveries.of(Folder(spark, zone({}))))
    assert (remaining_df := table.read()).isEmpty() and remaining_df.columns == [
        "path",
        "act_id",
    ]


def test_routes_each_file_type_to_its_dataset(spark, tmp_path, zone):
    contents = {
        "a.xlsx": WORKBOOK_BYTES,
        "b.CSV": b"procedure_id\n7",
        "c.json": make_acts_json("1"),
        "d.html": b"<p>",
    }
    contents["c.metadata.json"] = b"{}"
    folder = zone({name: (content, 1) for name, content in contents.items()})
    report_df = imports.sync_landing_folder(spark, tmp_path, tmp_path, folder)
    assert collect_sorted(
        report_df, "path", "dataset_name", "change", "row_count", "reason"
    ) == [
        ("a.xlsx", "authorities", "added", 2, None),
        ("b.CSV", "administrative_procedures", "added", 1, None),
        ("c.json", "legal_acts", "added", 1, None),
        ("d.html", None, None, 0, "unsupported_extension"),
    ]
    synced_df = imports.get_synced_import(Lake(spark, tmp_path), "authorities").read()
    assert collect_sorted(synced_df) == collect_sorted(
        imports.scan_workbooks(spark, tmp_path, folder)
    )
