"""DuckDB SQL equivalents of the data quality jobs."""

from civiclake.plans.fragments_sql import clean_text, code, number
from civiclake.plans.indicators_sql import ALL_INDICATORS
from civiclake.plans.provenance_sql import SOURCE_INVENTORY
from civiclake.plans.registry_sql import AUTHORITIES
from civiclake.plans.territories_sql import REGIONAL_COMPARISONS
from civiclake.presets import SOURCE_STATUSES
from civiclake.schemas import INPUT_SCHEMAS


def _row_check(table: str, check_name: str, failure_condition: str) -> str:
    return f"""SELECT '{check_name}', '{table}', count(*) FILTER (affected), count(*)
        FROM (SELECT {failure_condition} AS affected FROM {table})"""


def _constant_check(
    table: str, check_name: str, affected_rows: int, total_rows: int
) -> str:
    return f"SELECT '{check_name}', '{table}', {affected_rows}, {total_rows}"


def _unique_key_check(table: str, key: str) -> str:
    return _row_check(
        table, "duplicate_keys", f"count(*) OVER (PARTITION BY {key}) > 1"
    )


def _null_checks(table: str, *columns: str) -> list[str]:
    return [
        _row_check(table, f"missing_{column}", f"{column} IS NULL")
        for column in columns
    ]


def _status_check(table: str) -> str:
    return _row_check(
        table, "valid_source_status", f"(status IN {SOURCE_STATUSES}) IS NOT true"
    )


def _published_table_checks(table: str, column_count: int, key: str) -> list[str]:
    schema_check = _constant_check(table, "required_columns", 0, column_count)
    return [
        _row_check(table, "file_exists", "false"),
        schema_check,
        _unique_key_check(table, key),
    ]


def _build_report_query(*checks: str) -> str:
    return f"""
SELECT *, affected_rows / nullif(total_rows, 0) AS affected_share,
    CASE WHEN check_name LIKE 'missing_%' AND check_name <> 'missing_procedure_name_standardized'
        THEN if(affected_share > 0.2::DOUBLE, 'warn', 'pass')
        ELSE if(affected_rows > 0, 'fail', 'pass') END AS check_status,
    CASE check_status WHEN 'warn' THEN 'warning' WHEN 'fail' THEN 'error' ELSE 'info' END
        AS severity
FROM ({" UNION ALL ".join(checks)}) checks(check_name, dataset_name, affected_rows, total_rows)"""


_COLUMNS = "check_name, dataset_name, check_status, affected_rows, total_rows, affected_share, severity"

_PUBLISHED_CHECKS = _build_report_query(
    *_published_table_checks("source_inventory", 18, "source_id"),
    _status_check("source_inventory"),
    *_published_table_checks("authorities", 14, "authority_id"),
    *_null_checks("authorities", "source_url", "municipality_code", "website"),
    *_published_table_checks("indicators", 13, "indicator_id"),
    *_null_checks("indicators", "value"),
    _row_check("indicators", "range_observation_count", "observation_count < 0"),
    *_published_table_checks(
        "territorial_comparisons",
        11,
        "indicator_name, territorial_code, reference_period",
    ),
    _row_check(
        "territorial_comparisons",
        "range_coverage_rate",
        "coverage_rate NOT BETWEEN 0 AND 1",
    ),
    _row_check(
        "territorial_comparisons", "range_observation_count", "observation_count < 0"
    ),
)

PUBLISHED_CHECKS = f"""
WITH source_inventory AS MATERIALIZED ({SOURCE_INVENTORY}),
authorities AS MATERIALIZED ({AUTHORITIES}),
indicators AS MATERIALIZED ({ALL_INDICATORS}),
territorial_comparisons AS MATERIALIZED ({REGIONAL_COMPARISONS})
SELECT {_COLUMNS} FROM ({_PUBLISHED_CHECKS})
"""

FAILING_CHECKS = f"SELECT * FROM ({PUBLISHED_CHECKS}) WHERE check_status <> 'pass'"

_RAW_CHECKS = _build_report_query(
    _constant_check("administrative_procedures", "required_columns", 1, 3),
    _unique_key_check("administrative_procedures", "procedure_id"),
    *_null_checks("administrative_procedures", "authority_code"),
    _row_check(
        "administrative_procedures",
        "range_statutory_deadline_days",
        f"{number(clean_text('statutory_deadline_days'))} NOT BETWEEN 1 AND 365",
    ),
    _constant_check(
        "administrative_procedures", "missing_procedure_name_standardized", 1, 1
    ),
    _unique_key_check(
        "legal_provisions", "act_id, article, paragraph, letter, valid_from"
    ),
    *_null_checks("legal_provisions", "provision_text", "valid_to"),
    _row_check("source_catalogue", "file_exists", "false"),
    _unique_key_check("source_catalogue", "source_id"),
    _status_check("source_catalogue"),
)

RAW_CHECKS = f"SELECT {_COLUMNS} FROM ({_RAW_CHECKS})"


def _orphan_count_query(
    child: str, child_key: str, parent: str, parent_key: str
) -> str:
    return f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS total_rows,
    count(*) - count(link) AS null_rows, count(link) FILTER (known IS NOT true) AS orphan_rows,
    count(DISTINCT link) FILTER (known IS NOT true) AS orphan_keys
FROM (SELECT {child_key} AS link, link IN (SELECT {parent_key} FROM {parent}) AS known FROM {child})
"""


ORPHAN_COUNTS = " UNION ALL ".join(
    [
        _orphan_count_query("legal_provisions", "act_id", "legal_acts", "act_id"),
        _orphan_count_query(
            "provision_reviews", "provision_id", "legal_provisions", "provision_id"
        ),
        _orphan_count_query(
            "administrative_procedures",
            code("authority_code"),
            "registry_entries",
            code("codice_ipa"),
        ),
        _orphan_count_query("download_manifests", "path", "landed_files", "path"),
        _orphan_count_query(
            "landed_files", "source_id", "source_catalogue", "source_id"
        ),
    ]
)

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS dataset_name, count(*) AS row_count FROM {table}"
    for table in INPUT_SCHEMAS
)
