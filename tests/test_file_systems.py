"""Tests for Hadoop-only file systems and arbitrarily large files, using synthetic data."""

import hashlib
import os
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from civiclake.plans import imports, provenance
from civiclake.sources.files import Folder, open_files, scan_files, unpack_files
from civiclake.sources.tables import read_table
from tests.support import make_df, collect_sorted, write_inputs
from tests.test_landing import WORKBOOK_BYTES, SIDECAR

NOON = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for tmp_path, with the mount defined only in the session config."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark.conf.set(
        conf_key := f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(conf_key)


def write_files(folder, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def count_child_page_faults(spark) -> int:
    """Return the minor page fault count of the JVM's child processes; each one adds dozens."""
    proc_stat = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/stat").read_text()
    return int(proc_stat.rpartition(")")[2].split()[8])


def test_ingest_reports_every_data_file_in_mounted_folder(spark, tmp_path, mounted):
    files = {
        "_b.json": b'[{"act_id": "x"}]',
        "_b.metadata.json": SIDECAR.encode(),
        ".hidden/_c [1].csv": b"procedure_id\n1\n2\n3",
        "sub/.book.xlsx": WORKBOOK_BYTES,
        "empty.json": b"",
    }
    hadoop_files = [
        "_SUCCESS",
        "_temporary/0/a.csv",
        ".gone.csv.crc",
        "a.csv._COPYING_",
    ]
    write_files(tmp_path / "zone", files | dict.fromkeys(hadoop_files, b""))
    result = imports.ingest_landing_folder(
        spark, mounted, f"{mounted}/out", f"{mounted}/zone"
    )
    assert collect_sorted(result, "path", "row_count", "sidecar_state") == [
        (".hidden/_c [1].csv", 3, "absent"),
        ("_b.json", 1, "ok"),
        ("empty.json", 0, "absent"),
        ("sub/.book.xlsx", 2, "absent"),
    ]
    quarantine_df = read_table(spark, tmp_path / "out/quarantine/landing_files.parquet")
    assert collect_sorted(quarantine_df) == [("empty.json", "empty")]


def test_lands_and_verifies_folder_by_streaming(spark, tmp_path, mounted):
    files = {
        "_a.csv": b"1,2",
        "_a.metadata.json": SIDECAR.encode(),
        "d/bad.json": b"[1,]",
    }
    write_files(tmp_path / "zone", files)
    body = f'{{"sha256": "{hashlib.sha256(b"1,2").hexdigest()}", "content_length": 3}}'
    write_inputs(
        tmp_path,
        source_catalogue=[],
        download_manifests=[(1, "s", "_a.csv", NOON, body)],
    )
    landing_dir = f"{mounted}/zone"
    output_dir = f"{mounted}/out"
    for force in (False, True):
        landed_df = provenance.land_raw_files(
            spark, mounted, output_dir, force, landing_dir
        )
    assert collect_sorted(landed_df, "path", "source_id", "verdict") == [
        ("_a.csv", "s", "accepted"),
        ("d/bad.json", None, "invalid_json"),
    ]
    verified_df = provenance.verify_landed_files(spark, mounted, f"{mounted}/out/raw")
    assert collect_sorted(verified_df, "path", "verdict") == [("_a.csv", "verified")]


def test_archived_files_with_hadoop_reserved_names_round_trip(spark, tmp_path):
    paths = [
        "_SUCCESS",
        "_temporary/a",
        ".a.crc",
        "a._COPYING_",
        "./b",
        "_plain",
        ".plain",
    ]
    archive_df = make_df(
        spark, "landed_files", [(path, "s", NOON, b"1") for path in paths]
    )
    restored_df = scan_files(spark, unpack_files(archive_df, str(tmp_path)))
    assert collect_sorted(restored_df, "path", "modified_at") == [
        (path, NOON) for path in sorted(paths)
    ]
    assert {"_plain", ".plain"} < set(os.listdir(tmp_path))


def test_hashes_file_larger_than_2_gib(spark, tmp_path):
    with open(tmp_path / "sparse.bin", "wb+") as file:
        file.truncate(size := 2**31 + 5)
        expected = hashlib.file_digest(file, "sha256").hexdigest()
    manifest_df = imports.file_manifest(spark, tmp_path, tmp_path)
    assert collect_sorted(manifest_df) == [("sparse.bin", expected, size, "accepted")]


def test_freshness_check_does_not_read_file_contents(spark, tmp_path, mounted):
    write_files(tmp_path / "zone", {"fresh": b"1", "stale": b"22", "void": b""})
    os.utime(tmp_path / "zone/stale", (0, NOON.timestamp() - 7 * 86400 - 1))
    os.utime(tmp_path / "zone/fresh", (0, NOON.timestamp() - 7 * 86400))
    # A mismatched .crc file makes any Hadoop read of the data file fail.
    write_files(tmp_path / "zone", {".fresh.crc": b"crc\0\0\0\2\0" + bytes(4)})
    with pytest.raises(Exception, match="(?i)checksum"):
        imports.file_manifest(spark, mounted, f"{mounted}/zone").collect()
    report_df = provenance.file_freshness(
        spark, mounted, NOON, landing_dir=f"{mounted}/zone"
    )
    assert collect_sorted(report_df, "path", "content_length", "is_fresh") == [
        ("fresh", 1, True),
        ("stale", 2, False),
        ("void", 0, False),
    ]


def test_chunks_reassemble_into_original_files(spark, tmp_path):
    files = {str(size): os.urandom(size) for size in (0, 1, 9, 10, 11, 95)}
    write_files(tmp_path, files)
    folder = Folder(spark, tmp_path)
    chunks_df = folder.stream(folder.listing, chunk_bytes=10)
    assert chunks_df.agg(F.max(F.length("content"))).first()[0] == 10
    streams = open_files(chunks_df.toArrow().to_batches(3))
    assert {path: file.read(13) + file.read() for path, file in streams} == files


def test_unpack_does_not_spawn_subprocess_per_file_or_folder(spark, tmp_path):
    def read_child_page_faults() -> int:
        proc_stat = Path(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/stat"
        ).read_text()
        return int(proc_stat.rpartition(")")[2].split()[8])

    files = [(f"{i % 200}/{i}.csv", b"a,b") for i in range(400)]
    archive_df = make_df(spark, "path string, content binary", files)
    faults_before = read_child_page_faults()
    unpack_files(archive_df, str(tmp_path))
    # Even the smallest process causes dozens of page faults.
    assert read_child_page_faults() - faults_before < 10 * len(files)
    stored_paths = [tmp_path / path for path, _ in files]
    assert {path.read_bytes() for path in stored_paths} == {b"a,b"}
    assert {path.stat().st_mode & 0o777 for path in stored_paths} == {0o644}
    assert {path.parent.stat().st_mode & 0o777 for path in stored_paths} == {0o755}


def test_unpack_to_mounted_folder_avoids_subprocesses_and_extra_files(
    spark, tmp_path, mounted
):
    files = {f"{i % 200}/{i}.csv": b"a,b" for i in range(400)}
    archive_df = make_df(spark, "path string, content binary", list(files.items()))
    faults_before = count_child_page_faults(spark)
    unpack_files(archive_df, f"{mounted}/zone")
    assert count_child_page_faults(spark) - faults_before < 10 * len(files)
    landing_dir = tmp_path / "zone"
    stored_paths = [path for path in landing_dir.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(landing_dir)): path.read_bytes() for path in stored_paths
    } == files
    assert {path.stat().st_mode & 0o777 for path in stored_paths} == {0o644}
    assert {path.parent.stat().st_mode & 0o777 for path in stored_paths} == {0o755}


def test_overwritten_file_does_not_fail_on_stale_checksum(spark, tmp_path, mounted):
    write_files(tmp_path, {"a.csv": b"old", ".a.csv.crc": b"crc\0\0\0\2\0" + bytes(4)})
    unpack_files(
        make_df(spark, "path string, content binary", [("a.csv", b"newer")]), mounted
    )
    assert collect_sorted(scan_files(spark, mounted), "path", "content") == [
        ("a.csv", b"newer")
    ]


def test_unpack_does_not_overwrite_directory_symlink(spark, tmp_path):
    write_files(tmp_path, {"elsewhere/a": b"1", "zone/b": b"2"})
    (tmp_path / "zone/link").symlink_to(tmp_path / "elsewhere")
    archive_df = make_df(spark, "path string, content binary", [("link", b"3")])
    restored_df = scan_files(spark, unpack_files(archive_df, str(tmp_path / "zone")))
    assert collect_sorted(restored_df, "path", "content") == [
        ("b", b"2"),
        ("link", b"3"),
        ("link/a", b"1"),
    ]


def test_unpack_resolves_nested_mount_points(spark, tmp_path):
    mount_table = f"t{uuid.uuid4().hex}"
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path / "outer",
        f"fs.viewfs.mounttable.{mount_table}.link./data/sub": tmp_path / "inner",
    }
    for conf_key, target in mounts.items():
        target.mkdir()
        spark.conf.set(conf_key, target.as_uri())
    archive_df = make_df(
        spark, "path string, content binary", [("a", b"1"), ("sub/b", b"2")]
    )
    try:
        unpack_files(archive_df, f"viewfs://{mount_table}/data")
    finally:
        for conf_key in mounts:
            spark.conf.unset(conf_key)
    assert [(tmp_path / path).read_bytes() for path in ("outer/a", "inner/b")] == [
        b"1",
        b"2",
    ]


@pytest.mark.parametrize("is_mounted", [False, True])
def test_large_folder_listing_is_balanced_across_partitions(
    spark, tmp_path, mounted, is_mounted
):
    parallelism = spark.sparkContext.defaultParallelism
    files = {f"large/{i}.csv": bytes(i % 7) for i in range(4000)}
    files |= {f"large/sub{i}/deep/a.csv": b"1" for i in range(50)}
    files |= {f"small{i}/a.csv": b"22" for i in range(parallelism)}
    write_files(tmp_path, files | {f"large/.{i}.partial": b"" for i in range(50)})
    for i in range(50):
        (tmp_path / f"large/broken{i}").symlink_to(tmp_path / "nowhere")
    for path in files:
        os.utime(tmp_path / path, (0, NOON.timestamp()))
    listing_df = Folder(spark, mounted if is_mounted else tmp_path).listing
    expected = sorted((path, len(content), NOON) for path, content in files.items())
    assert sorted(collect_sorted(listing_df, "path", "size", "modified_at")) == expected
    partition_counts_df = listing_df.groupBy(F.spark_partition_id()).count()
    assert (
        partition_counts_df.agg(F.max("count")).first()[0]
        < 2 * len(files) / parallelism
    )


def test_listing_deleted_folder_raises(spark, tmp_path):
    (landing_dir := tmp_path / "zone").mkdir()
    folder = Folder(spark, landing_dir)
    landing_dir.rmdir()
    with pytest.raises(Exception, match="NoSuchFile|FileNotFound"):
        folder.listing.collect()
