"""Tests for ingesting and validating a mixed-format landing folder, using synthetic files."""

import json
from datetime import datetime

from civiclake import schemas
from civiclake.operators.quality import MaxNullShare, OneOf
from civiclake.plans import imports
from civiclake.sources.tables import read_table
from tests.support import sort_rows, collect_sorted, write_inputs
from tests.workbook_files import make_text_rows, make_workbook

NOON = datetime(2026, 3, 1, 12)
WORKBOOK_BYTES = make_workbook(
    make_text_rows(schemas.REQUIRED_REGISTRY_FIELDS, ["a"] * 5, ["b"] * 5)
)
SIDECAR = json.dumps({"source_id": " s ", "official_url": "u", "retrieved_at": "t"})


def make_archive_rows(files: dict[str, bytes]) -> list[tuple]:
    return [(path, "archive", NOON, content) for path, content in files.items()]


def test_ingest_reports_every_archived_file_with_latest_sidecar(spark, tmp_path):
    files = {
        "d.1/a.XLSX": WORKBOOK_BYTES,
        "d.1/a.csv": b"procedure_id,source_id\n1,own",
        "d.1/page": b"<html>",
        "acts.json": b'[{"act_id": "x"}]',
        "empty.csv": b"",
        "stray.metadata.json": b"[{}, {}]",
    }
    manifests = [
        (3, "m", "d.1/a.XLSX", datetime(2026, 1, 1), '{"source_id": "older"}'),
        (1, "m", "d.1/a.csv", NOON, '{"source_id": "tied"}'),
        (2, "m", "d.1/a.gone", NOON, SIDECAR),
        (4, "m", "d.1/page", NOON, '{"source_id": 7}'),
        (5, "m", "acts.json", NOON, ""),
        (6, "m", "gone.csv", NOON, SIDECAR),
    ]
    data_dir = write_inputs(
        tmp_path, landed_files=make_archive_rows(files), download_manifests=manifests
    )
    assert collect_sorted(imports.ingest_landing_folder(spark, data_dir, tmp_path)) == [
        ("acts.json", "legal_acts", 1, "broken", None, None, None),
        ("d.1/a.XLSX", "authorities", 2, "ok", "s", "u", "t"),
        ("d.1/a.csv", "administrative_procedures", 1, "ok", "s", "u", "t"),
        ("d.1/page", None, 0, "ok", None, None, None),
        ("empty.csv", "administrative_procedures", 0, "absent", None, None, None),
        ("stray.metadata.json", "legal_acts", 2, "absent", None, None, None),
    ]
    procedures_df = read_table(
        spark, tmp_path / "clean/landed/administrative_procedures.parquet"
    )
    assert collect_sorted(procedures_df, "path", "source_id", "sidecar_source_id") == [
        ("d.1/a.csv", "own", "s")
    ]
    assert collect_sorted(
        read_table(spark, tmp_path / "quarantine/landing_files.parquet")
    ) == [
        ("d.1/page", "unsupported_extension"),
        ("empty.csv", "empty"),
    ]
    orphaned_sidecars_df = read_table(
        spark, tmp_path / "quarantine/orphaned_sidecars.parquet"
    )
    assert collect_sorted(orphaned_sidecars_df) == [("gone.metadata.json",)]


def test_folder_ingest_is_idempotent_and_needs_no_input_tables(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "a.xlsx").write_bytes(WORKBOOK_BYTES)
    (landing_dir / "a.metadata.json").write_text(SIDECAR)
    for _ in range(2):
        result = imports.ingest_landing_folder(
            spark, tmp_path / "none", output_dir, landing_dir
        )
    assert collect_sorted(result, "path", "row_count") == [("a.xlsx", 2)]
    acts_df = read_table(spark, output_dir / "clean/landed/legal_acts.parquet")
    assert acts_df.isEmpty() and set(schemas.ACT_FIELDS) < set(acts_df.columns)

    authorities_df = imports.ingest_registry_workbooks(
        spark, tmp_path / "none", output_dir, landing_dir
    )
    assert (
        collect_sorted(authorities_df, "source_id", "source_url", "retrieved_at")
        == [("s", "u", "t")] * 2
    )


def test_quality_checks_run_per_file(spark, tmp_path):
    populated_cols = [
        "procedure_id",
        "statutory_deadline_days",
        "authority_code",
        "fee_eur",
    ]
    other_cols = [
        name for name in schemas.PROCEDURE_FIELDS if name not in populated_cols
    ]
    full_schema_lines = [
        ",".join(populated_cols + other_cols),
        "1,-1,a,5",
        "1,0,a,5",
        ",x,a,5",
        ",3,N/A,5",
        "2,,,",
    ]
    partial_schema_lines = [",".join(["procedure_id", "fee_eur", *other_cols[1:]]), "1"]
    files = {
        "whole.csv": "\n".join(full_schema_lines).encode(),
        "lacking.CSV": "\n".join(partial_schema_lines).encode(),
    }
    files |= {
        "header.csv": b"procedure_id\n",
        "cut.parquet": b"PAR1",
        "acts.json": b"[]",
    }
    data_dir = write_inputs(tmp_path, landed_files=make_archive_rows(files))

    report_df = imports.check_procedure_deliveries(spark, data_dir, tmp_path)
    deadline_col = "statutory_deadline_days"
    missing_cols = f"procedure_name_original, authority_code, {deadline_col}"
    expected = [
        ("cut.parquet", "has_records", "fail", 1, 1, "error", None),
        ("header.csv", "has_records", "fail", 1, 1, "error", None),
        ("whole.csv", "required_columns", "pass", 0, 21, "info", None),
        ("whole.csv", "duplicate_keys", "fail", 4, 5, "error", None),
        ("whole.csv", f"range_{deadline_col}", "fail", 1, 5, "error", None),
        ("whole.csv", "missing_authority_code", "warn", 2, 5, "error", None),
        ("whole.csv", "missing_fee_eur", "pass", 1, 5, "info", None),
        ("lacking.CSV", "required_columns", "fail", 3, 21, "error", missing_cols),
        ("lacking.CSV", "duplicate_keys", "pass", 0, 1, "info", None),
        ("lacking.CSV", f"range_{deadline_col}", "fail", 1, 1, "error", deadline_col),
        (
            "lacking.CSV",
            "missing_authority_code",
            "fail",
            1,
            1,
            "error",
            "authority_code",
        ),
        ("lacking.CSV", "missing_fee_eur", "warn", 1, 1, "warning", None),
    ]
    assert collect_sorted(report_df.drop("affected_share", "description")) == sort_rows(
        expected
    )
    descriptions = collect_sorted(report_df.dropna(), "absent_columns", "description")
    assert all(text == f"Absent columns: {names}" for names, text in descriptions)
    assert (
        read_table(spark, tmp_path / "quality/procedure_delivery_report.csv").count()
        == 12
    )

    rules = [
        MaxNullShare("fee_eur", 0.1, "info"),
        OneOf("authority_code", ["a"], "known"),
    ]
    custom_report_df = imports.check_procedure_deliveries(spark, data_dir, rules=rules)
    assert collect_sorted(
        custom_report_df.where("check_name != 'has_records'"),
        "path",
        "check_status",
        "severity",
    ) == [
        ("lacking.CSV", "warn", "info"),
        ("whole.csv", "fail", "error"),
        ("whole.csv", "warn", "info"),
    ]
