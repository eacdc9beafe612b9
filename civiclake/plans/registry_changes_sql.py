"""DuckDB SQL equivalents of the registry change tracking jobs."""

from civiclake.plans.registry_sql import (
    AUTHORITIES,
    MEASURE_CODES,
    MEASURE_VALUES,
    UPDATED_AUTHORITIES,
)

STATE_COLUMNS = """authority_id, authority_name_standardized, authority_type, territorial_level,
    municipality_code, region_code, website, digital_address, retrieved_at"""

_TRACKED_FIELDS = "authority_name_standardized, authority_type, municipality_code, website, digital_address"

_RECORDS = f"""records AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY authority_code
        ORDER BY origin = 'update', retrieved_at NULLS FIRST, record_id) AS turn
    FROM (
        SELECT authority_code, 'entry' AS origin, entry_id AS record_id, {STATE_COLUMNS}
        FROM ({AUTHORITIES})
        UNION SELECT authority_code, 'update', update_id, {STATE_COLUMNS} FROM ({UPDATED_AUTHORITIES}))
    WHERE authority_code <> ''),
earlier AS (
    FROM records WHERE origin = 'entry'
    QUALIFY turn = max(turn) OVER (PARTITION BY authority_code)),
later AS (FROM records QUALIFY turn = max(turn) OVER (PARTITION BY authority_code))"""

CURRENT_RECORDS = f"WITH {_RECORDS} SELECT * EXCLUDE (turn) FROM later"

STATE_AT_END_OF_FEBRUARY = f"""
WITH {_RECORDS}
SELECT * EXCLUDE (turn) FROM records
WHERE EXISTS (FROM records WHERE retrieved_at < '2026-02-29') AND coalesce(
    retrieved_at < '2026-02-29',
    origin = 'entry' OR record_id < (
        SELECT min(update_id) FROM registry_updates WHERE retrieved_at >= '2026-02-29'),
    true)
QUALIFY turn = max(turn) OVER (PARTITION BY authority_code)
"""

VERSION_HISTORY = f"""
WITH {_RECORDS},
openings AS (
    FROM records
    QUALIFY [{_TRACKED_FIELDS}] IS DISTINCT FROM
        lag([{_TRACKED_FIELDS}]) OVER (PARTITION BY authority_code ORDER BY turn))
SELECT authority_code, row_number() OVER body::INT AS version_number, {_TRACKED_FIELDS},
    retrieved_at AS valid_from, lead(retrieved_at) OVER body AS valid_to,
    lead(turn) OVER body IS NULL AS is_current
FROM openings WINDOW body AS (PARTITION BY authority_code ORDER BY turn)
"""

FIELD_CHANGES = f"""
WITH {_RECORDS},
fields AS (
    SELECT authority_code, old_values IS NULL AS is_new,
        unnest(string_split('{_TRACKED_FIELDS}', ', ')) AS field,
        unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM (SELECT authority_code, [{_TRACKED_FIELDS}] AS new_values FROM later)
    LEFT JOIN (SELECT authority_code, [{_TRACKED_FIELDS}] AS old_values FROM earlier)
    USING (authority_code))
SELECT authority_code, field, old_value, new_value,
    CASE WHEN is_new THEN 'new_authority' WHEN old_value IS NULL THEN 'filled'
        WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
FROM fields WHERE old_value IS DISTINCT FROM new_value
"""

REGIONAL_VARIATION = f"""
WITH {_RECORDS}
SELECT region_code, measure, previous_value, current_value,
    (current_value - previous_value) / nullif(previous_value, 0) AS relative_change,
    coalesce(round(abs(relative_change), 9) > 0.02::DOUBLE,
        previous_value <> 0 OR current_value <> 0, true) AS is_anomalous
FROM (
    SELECT region_code, unnest({MEASURE_CODES}) AS measure,
        unnest({MEASURE_VALUES}) AS previous_value
    FROM earlier GROUP BY region_code)
FULL JOIN (
    SELECT region_code, unnest({MEASURE_CODES}) AS measure,
        unnest({MEASURE_VALUES}) AS current_value
    FROM later GROUP BY region_code)
USING (region_code, measure)
WHERE region_code IN (SELECT region_code FROM region_codes)
"""
