"""DuckDB SQL equivalents of the procedure jobs."""

from civiclake.plans.fragments_sql import (
    canonical_name,
    clean_text,
    code,
    latest_records,
    number,
    quality_flag,
)
from civiclake.plans.registry_sql import AUTHORITIES


def _parse_boolean(column: str) -> str:
    return f"CASE lower({clean_text(column)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


_NORMALIZED_AMOUNT = (
    "if(',' IN amount, replace(replace(amount, '.', ''), ',', '.'), amount)"
)

FEES_AND_DEADLINES = f"""
SELECT DISTINCT procedure_id, retrieved_at, {number(_NORMALIZED_AMOUNT)} AS fee_amount,
    CASE WHEN amount IS NULL THEN 'missing' WHEN fee_amount IS NULL THEN 'invalid' ELSE 'ok' END
        AS fee_state,
    {number(clean_text("statutory_deadline_days"))} AS deadline_days
FROM (
    SELECT *, regexp_replace({clean_text("fee_eur")}, '[€% ]', '', 'g') AS amount
    FROM administrative_procedures)
"""

CLEAN_PROCEDURES = f"""
SELECT procedure_id, procedure_name_original,
    {canonical_name("procedure_name_original")} AS procedure_name_standardized,
    lower({clean_text("procedure_type")}) AS procedure_type, lower({clean_text("life_event")}) AS life_event,
    lower({clean_text("economic_sector")}) AS economic_sector,
    {canonical_name("competent_authority")} AS authority_name_standardized,
    {code("authority_code")} AS authority_code, {code("territorial_code")} AS territorial_code,
    left({code("territorial_code")}, 2) AS region_code, deadline_days,
    lower({clean_text("deadline_day_type")}) AS deadline_day_type, fee_amount,
    {_parse_boolean("digital_submission")} AS is_digital_submission,
    {_parse_boolean("end_to_end_digital")} AS is_end_to_end,
    {_parse_boolean("physical_presence_required")} AS needs_presence, source_id, retrieved_at
FROM {latest_records("administrative_procedures", "procedure_id")}
JOIN ({FEES_AND_DEADLINES}) USING (procedure_id, retrieved_at)
"""

AUTHORITY_LINKS = f"""
WITH authorities AS MATERIALIZED ({AUTHORITIES})
SELECT procedure_id,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END
        AS match_kind,
    len(coalesce(by_code, by_name, [])) AS candidate_count,
    if(candidate_count = 1, coalesce(by_code, by_name)[1], NULL) AS authority_id
FROM ({CLEAN_PROCEDURES})
LEFT JOIN (
    SELECT authority_code, list(DISTINCT authority_id) AS by_code
    FROM authorities WHERE authority_code <> '' GROUP BY ALL) USING (authority_code)
LEFT JOIN (
    SELECT authority_name_standardized, list(DISTINCT authority_id) AS by_name
    FROM authorities WHERE authority_name_standardized <> '' GROUP BY ALL)
USING (authority_name_standardized)
"""

DIGITAL_SHARES = f"""
SELECT region_code, procedure_type, region_name, count(*) AS procedure_count,
    count(is_end_to_end) AS observation_count, avg(is_end_to_end::INT) AS end_to_end_share,
    observation_count / procedure_count AS coverage_rate,
    {quality_flag("observation_count", "coverage_rate")} AS quality_flag
FROM ({CLEAN_PROCEDURES}) JOIN region_codes USING (region_code)
GROUP BY region_code, procedure_type, region_name
"""

_COSTS = f"""(
    SELECT *, if(fee_amount >= 0, fee_amount, NULL) AS fee,
        if(deadline_days >= 0 AND deadline_day_type = 'calendario', deadline_days, NULL) AS deadline
    FROM ({CLEAN_PROCEDURES}))"""

REGIONAL_MEDIANS = f"""
SELECT procedure_name_standardized, region_code, count(*) AS procedure_count,
    count(fee) AS fee_count, median(fee) AS median_fee,
    any_value(usual_fee) AS national_median_fee,
    median_fee / nullif(national_median_fee, 0) AS fee_ratio,
    median(deadline) AS median_deadline_days,
    any_value(usual_deadline) AS national_median_deadline_days
FROM (
    SELECT *, median(fee) OVER country AS usual_fee, median(deadline) OVER country AS usual_deadline
    FROM {_COSTS} SEMI JOIN region_codes USING (region_code)
    WHERE procedure_name_standardized <> ''
    WINDOW country AS (PARTITION BY procedure_name_standardized))
GROUP BY procedure_name_standardized, region_code
"""

BURDEN_BY_LIFE_EVENT = f"""
SELECT territorial_code, life_event, economic_sector, count(*) AS procedure_count,
    count(DISTINCT authority_code) AS authority_count, sum(fee) AS total_fee,
    count(*) - count(fee) AS unknown_fee_count, max(deadline) AS longest_deadline_days,
    count(*) FILTER (needs_presence) AS presence_count
FROM {_COSTS} WHERE territorial_code IS NOT NULL AND life_event IS NOT NULL GROUP BY ALL
"""
