"""DuckDB batch queries equivalent to the final results of the streaming jobs."""

from civiclake.plans.cubes_sql import DECODED
from civiclake.plans.legal_sql import FLAG_VALUES, LATEST_PROVISIONS
from civiclake.plans.provenance_sql import PARSED_MANIFESTS
from civiclake.plans.registry_changes_sql import STATE_COLUMNS
from civiclake.plans.registry_sql import UPDATED_AUTHORITIES

CLEAN_UPDATES = f"SELECT DISTINCT update_id, authority_code, {STATE_COLUMNS} FROM ({UPDATED_AUTHORITIES})"

CURRENT_AUTHORITIES = f"""
SELECT authority_code, update_id, count(*) OVER body AS update_count, {STATE_COLUMNS}
FROM ({CLEAN_UPDATES}) WHERE authority_code <> '' WINDOW body AS (PARTITION BY authority_code)
QUALIFY row_number() OVER (body ORDER BY retrieved_at DESC NULLS LAST, update_id DESC) = 1
"""

WEEKLY_ACTIVITY = f"""
SELECT date_trunc('week', try_strptime(retrieved_at[:10], '%Y-%m-%d'))::DATE AS week_start,
    region_code, region_name, count(*) AS update_count,
    count(DISTINCT authority_code) AS authority_count,
    count(digital_address) / count(*) AS digital_address_share
FROM ({CLEAN_UPDATES}) JOIN region_codes USING (region_code)
WHERE week_start IS NOT NULL GROUP BY ALL
"""

NIGHTLY_QUALITY = f"""
SELECT download_day, check_name, count(*) - count(field) AS affected_rows, count(*) AS total_rows,
    affected_rows / total_rows AS affected_share,
    if(affected_share > 0.2::DOUBLE, 'warn', 'pass') AS check_status
FROM (
    SELECT retrieved_at[:10] AS download_day,
        'missing_' || unnest(['website', 'digital_address', 'municipality_code']) AS check_name,
        unnest([website, digital_address, municipality_code]) AS field
    FROM ({UPDATED_AUTHORITIES}))
GROUP BY download_day, check_name
"""

REVIEW_QUEUE = f"""
SELECT provision_id, act_id, retrieved_at, list_sum({FLAG_VALUES}::INT[])::INT AS flag_count,
    count(review_id) AS undecided_reviews
FROM {LATEST_PROVISIONS} LEFT JOIN provision_reviews USING (provision_id)
WHERE candidate_for_review GROUP BY ALL HAVING count(imposes_obligation) = 0
"""

SOURCE_UPDATES = f"""
SELECT source_id, source_name, count(*) AS manifest_count,
    count(*) FILTER (NOT is_object) AS unreadable_count,
    count(*) FILTER (downloaded) AS download_count, max(retrieved_at) AS last_successful_update
FROM ({PARSED_MANIFESTS}) LEFT JOIN source_catalogue USING (source_id) GROUP BY ALL
"""

PUBLISHED_CUBES = f"""{DECODED}
SELECT dataset_code, document_count, invalid_count, current_document_id,
    coalesce(cells, 0) AS observation_count, value_sum
FROM (
    SELECT dataset_code, count(*) AS document_count, count(error) AS invalid_count
    FROM catalog GROUP BY dataset_code)
LEFT JOIN (
    SELECT r.dataset_code, document_id AS current_document_id, count(value) AS cells,
        sum(value) AS value_sum
    FROM releases r LEFT JOIN grid USING (document_id)
    WHERE r.next_document_id IS NULL GROUP BY ALL) USING (dataset_code)
"""
