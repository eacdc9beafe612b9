"""DuckDB SQL equivalents of the file import jobs that can be expressed in SQL."""

from civiclake.plans.provenance_sql import DELIVERY_VERDICTS
from civiclake.schemas import ACT_FIELDS

_MEMBERS = ", ".join(f"act ->> '{name}' AS {name}" for name in ACT_FIELDS)

IMPORTED_ACTS = f"""
SELECT path, {_MEMBERS}
FROM (
    SELECT path, unnest(acts) AS act
    FROM (
        SELECT path, TRY_CAST(try(decode(content)) AS JSON) -> '$[*]' AS acts
        FROM landed_files WHERE path ILIKE '%.json')
    WHERE list_bool_and(list_transform(acts, lambda item: json_type(item) = 'OBJECT')))
"""

FILE_FINGERPRINTS = (
    f"SELECT path, sha256, content_length, verdict FROM ({DELIVERY_VERDICTS})"
)

FIRST_FILE_MANIFEST = f"SELECT *, 'added' AS change FROM ({FILE_FINGERPRINTS})"

RELEASE_DELIVERIES = r"""
SELECT release_number, path, octet_length(content) AS content_length,
    date_trunc('millisecond', f.modified_at) AS modified_at, sha256(content) AS sha256, as_of,
    content_length > 0 AND f.modified_at >= as_of - INTERVAL 168 HOURS AS is_fresh
FROM landed_files f JOIN (
    VALUES (1, TIMESTAMPTZ '2026-03-01 00:00:00+00'), (2, TIMESTAMPTZ '2026-04-01 00:00:00+00')
) releases(release_number, as_of) ON release_number = 2 OR f.modified_at < as_of
WHERE regexp_matches(lower(path), '\.(csv|parquet)$')
"""
