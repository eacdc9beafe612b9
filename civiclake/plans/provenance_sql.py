"""DuckDB SQL equivalents of the provenance jobs."""

from civiclake.plans.fragments_sql import clean_text
from civiclake.presets import SOURCE_STATUSES
from civiclake.schemas import INVENTORY_COLUMNS


def _json_field(name: str, json_type: str) -> str:
    return f"if(json_type(doc, '{name}') LIKE '{json_type}', doc ->> '{name}', NULL)"


PARSED_MANIFESTS = rf"""
SELECT manifest_id, source_id, path, written_at, doc IS NOT NULL AS is_object,
    {clean_text(_json_field("retrieved_at", "VARCHAR"))} AS retrieved_at,
    {clean_text(_json_field("checked_at", "VARCHAR"))} AS checked_at,
    {clean_text(_json_field("sha256", "VARCHAR"))} AS sha256,
    {_json_field("downloaded", "BOOLEAN")}::BOOLEAN AS downloaded,
    {_json_field("content_length", "%BIGINT")}::BIGINT AS content_length,
    {_json_field("http_status", "%BIGINT")}::INT AS http_status
FROM (
    SELECT *, if(regexp_matches(body, '^\s*[{{]'), TRY_CAST(body AS JSON), NULL) AS doc
    FROM download_manifests)
"""

SOURCE_INVENTORY = f"""
SELECT {", ".join(INVENTORY_COLUMNS)}
FROM source_catalogue LEFT JOIN (
    SELECT source_id, max(retrieved_at) AS last_successful_update
    FROM ({PARSED_MANIFESTS}) GROUP BY source_id) USING (source_id)
WHERE coalesce(status IN {SOURCE_STATUSES}, true)
"""

SOURCE_COUNTS = """
SELECT source_category, status, count(*) AS source_count FROM source_catalogue GROUP BY ALL
"""

MANUAL_LEGAL_SOURCES = """
SELECT source_id FROM source_catalogue
WHERE source_category = 'legislation' AND automated_download IS NOT true
"""

INVALID_STATUSES = f"""
SELECT status, count(*) AS source_count FROM source_catalogue
WHERE status NOT IN {SOURCE_STATUSES} GROUP BY status
"""

DELIVERY_VERDICTS = """
SELECT path, source_id,
    CASE WHEN octet_length(content) = 0 THEN 'empty'
        WHEN path NOT ILIKE '%.json' THEN 'accepted'
        WHEN json_valid(try(decode(content))) THEN 'accepted' ELSE 'invalid_json' END AS verdict,
    sha256(content) AS sha256, octet_length(content) AS content_length,
    modified_at AS retrieved_at, source_name, institution, official_url, license
FROM landed_files LEFT JOIN source_catalogue USING (source_id)
"""

FILE_FRESHNESS = """
SELECT path, content IS NOT NULL AS file_exists, octet_length(content) AS content_length,
    modified_at,
    coalesce(content_length > 0 AND modified_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00', false)
        AS is_fresh,
    NOT is_fresh AS needs_refresh
FROM landed_files FULL JOIN (SELECT DISTINCT path FROM download_manifests) USING (path)
"""

FILE_AUDIT = f"""
SELECT path, manifest_id, lower(m.sha256) AS expected_sha256, content_length AS expected_length,
    sha256(content) AS actual_sha256, octet_length(content) AS actual_length,
    CASE WHEN content IS NULL THEN 'file_missing' WHEN manifest_id IS NULL THEN 'no_manifest'
        WHEN expected_sha256 IS NULL OR expected_length IS NULL THEN 'manifest_unusable'
        WHEN expected_length <> actual_length THEN 'size_mismatch'
        WHEN expected_sha256 <> actual_sha256 THEN 'hash_mismatch' ELSE 'verified' END AS verdict
FROM landed_files FULL JOIN (
    FROM ({PARSED_MANIFESTS})
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY written_at DESC, manifest_id DESC) = 1) m
USING (path)
"""

DOWNLOAD_HISTORY = f"""
SELECT path, row_number() OVER file::INT AS download_number, retrieved_at, sha256,
    lag(retrieved_at) OVER file AS previous_retrieved_at,
    sha256 <> lag(sha256) OVER file AS content_changed
FROM (
    SELECT DISTINCT path, retrieved_at, lower(sha256) AS sha256 FROM ({PARSED_MANIFESTS})
    WHERE downloaded AND retrieved_at IS NOT NULL AND sha256 IS NOT NULL)
WINDOW file AS (PARTITION BY path ORDER BY retrieved_at, sha256)
"""

# Hadoop reports file modification times with millisecond precision.
LANDING_INVENTORY = r"""
SELECT regexp_extract(path, '^([^/]*)/', 1) AS folder,
    lower(regexp_extract(path, '\.([^./]*)$', 1)) AS extension, count(*) AS file_count,
    sum(size)::BIGINT AS total_bytes, max(size) AS largest_bytes,
    count(*) FILTER (size = 0) AS empty_count,
    count(*) FILTER (size > 0 AND moment >= TIMESTAMPTZ '2026-03-25 00:00:00+00') AS fresh_count,
    min(moment) AS first_modified_at, max(moment) AS last_modified_at
FROM (
    SELECT path, octet_length(content) AS size, date_trunc('millisecond', modified_at) AS moment
    FROM landed_files)
GROUP BY ALL
"""
