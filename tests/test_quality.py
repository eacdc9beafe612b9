"""Tests for the pass, warn and fail outcomes of the data quality rules."""

from datetime import datetime, timezone

from civiclake.operators.quality import (
    Exists,
    HasColumns,
    InRange,
    MaxNullShare,
    OneOf,
    UniqueKey,
    run_checks,
)
from tests.support import make_df, collect_sorted

SCHEMA = "id long, key string, note string, share double, text string"
ROWS = [
    (1, "a", "x", -0.1, " 2 "),
    (2, "a", "x", 0.0, "1d"),
    (3, "b", "x", 1.0, None),
    (4, None, "x", float("nan"), "1e0"),
    (5, None, None, None, "NaN"),
]


def get_check_results(spark, df, rules) -> list[tuple]:
    suites = {f"{i:02}": [rule] for i, rule in enumerate(rules)}
    report_df = run_checks(spark, dict.fromkeys(suites, df), suites)
    columns = (
        "dataset_name",
        "check_status",
        "severity",
        "affected_rows",
        "total_rows",
    )
    return [row[1:] for row in collect_sorted(report_df, *columns)]


def test_rules_pass_warn_and_fail(spark):
    cases = [
        (Exists(), ("pass", "info", 0, 5)),
        (HasColumns(["id"]), ("pass", "info", 0, 1)),
        (HasColumns(["id", "b", "c"]), ("fail", "error", 2, 3)),
        (UniqueKey(["id", "absent"]), ("pass", "info", 0, 5)),
        (UniqueKey(["key"]), ("fail", "error", 4, 5)),
        (UniqueKey(["absent"]), ("pass", "info", 0, 5)),
        (MaxNullShare("note"), ("pass", "info", 1, 5)),
        (MaxNullShare("note", max_missing_share=0.1), ("warn", "warning", 1, 5)),
        (MaxNullShare("share"), ("warn", "warning", 2, 5)),
        (MaxNullShare("share", severity="error"), ("warn", "error", 2, 5)),
        (MaxNullShare("note", severity="error"), ("pass", "info", 1, 5)),
        (MaxNullShare("absent"), ("fail", "error", 1, 1)),
        (InRange("id", minimum=1), ("pass", "info", 0, 5)),
        (InRange("share", 0, 1), ("fail", "error", 1, 5)),
        (InRange("text", 0, 1), ("fail", "error", 1, 5)),
        (InRange("absent"), ("fail", "error", 1, 1)),
        (OneOf("key", ["a"], "known_key"), ("fail", "error", 3, 5)),
    ]
    rules = [rule for rule, _ in cases] + [OneOf("absent", ["a"], "skipped")]
    assert get_check_results(spark, make_df(spark, SCHEMA, ROWS), rules) == [
        expected for _, expected in cases
    ]


def test_report_lists_only_missing_columns(spark):
    rules = {
        "rows": [HasColumns(["b", "id", "c"]), MaxNullShare("d"), InRange("e", 0, 9)]
    }
    report_df = run_checks(spark, {"rows": make_df(spark, SCHEMA, ROWS)}, rules)
    expected = [(f"Absent columns: {names}",) for names in ("b, c", "d", "e")]
    assert collect_sorted(report_df, "description") == expected


def test_empty_dataset_passes_with_null_affected_share(spark):
    rules = {"empty": [Exists(), UniqueKey(["id"]), MaxNullShare("key")]}
    report_df = run_checks(spark, {"empty": make_df(spark, SCHEMA, [])}, rules)
    assert (
        collect_sorted(report_df, "check_status", "total_rows", "affected_share")
        == [("pass", 0, None)] * 3
    )


def test_missing_dataset_reports_one_failure_and_skips_rules(spark):
    run_time = datetime(2026, 4, 1, tzinfo=timezone.utc)
    report_df = run_checks(
        spark, {}, {"gone": [UniqueKey(["id"]), MaxNullShare("key")]}, run_time
    )
    assert collect_sorted(report_df.drop("description")) == [
        ("file_exists", "gone", "fail", 1, 1, 1.0, "error", "2026-04-01T00:00:00+00:00")
    ]
