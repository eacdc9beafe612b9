"""DuckDB SQL equivalents of the registry jobs."""

from civiclake.plans.fragments_sql import canonical_name, clean_text, code, stable_id

_EMAIL_COLUMNS = ", ".join(f"mail{slot}" for slot in range(1, 6))
_EMAIL_TYPE_COLUMNS = ", ".join(f"tipo_mail{slot}" for slot in range(1, 6))


def _build_standardization_query(table: str, id_column: str) -> str:
    return f"""
SELECT {id_column},
    {stable_id("authority", "authority_code", "authority_name_standardized")} AS authority_id,
    authority_code, authority_name_original, authority_name_standardized, authority_type,
    tipologia AS authority_type_original, codice_categoria AS category_code,
    codice_natura AS legal_nature_code, codice_fiscale_ente AS tax_code,
    codice_ateco AS ateco_code, ente_in_liquidazione AS in_liquidation,
    codice_istat AS istat_authority_code, acronimo AS acronym,
    CASE WHEN described = '' THEN 'non_classificato'
        WHEN regexp_matches(described, 'citt[àa] metropolitana') THEN 'citta_metropolitana'
        WHEN regexp_matches(described, 'comune|municipal') THEN 'comunale'
        WHEN regexp_matches(described, 'provincia') THEN 'provinciale'
        WHEN regexp_matches(described, 'regione|regionale') THEN 'regionale'
        WHEN regexp_matches(described, 'ministero|agenzia nazionale|presidenza del consiglio')
            THEN 'nazionale'
        ELSE 'altro' END AS territorial_level,
    left(municipality_code, 2) AS region_code, left(municipality_code, 3) AS province_code,
    municipality_code, codice_catastale_comune AS cadastral_code, cap AS postal_code,
    indirizzo AS address, {clean_text("sito_istituzionale")} AS website,
    coalesce(
        list_filter(mails, lambda mail, slot: mail IS NOT NULL AND kinds[slot] ILIKE '%pec%')[1],
        list_filter(mails, lambda mail: mail IS NOT NULL)[1]) AS digital_address,
    data_aggiornamento AS source_updated_at, 'ipa_entities' AS source_id,
    (SELECT official_url FROM source_catalogue WHERE source_id = 'ipa_entities') AS source_url,
    retrieved_at
FROM (
    SELECT *, lower(concat_ws(' ', authority_type, authority_name_original)) AS described,
        regexp_extract(seat, '^[+-]?') || repeat('0', 6 - length(seat))
            || regexp_replace(seat, '^[+-]', '') AS municipality_code
    FROM (
        SELECT *, {code("codice_ipa")} AS authority_code, {code("codice_comune_istat")} AS seat,
            {clean_text("denominazione_ente")} AS authority_name_original,
            {canonical_name("denominazione_ente")} AS authority_name_standardized,
            {clean_text("tipologia")} AS authority_type,
            list_transform([{_EMAIL_COLUMNS}], lambda mail: {clean_text("mail")}) AS mails,
            list_transform([{_EMAIL_TYPE_COLUMNS}], lambda kind: {clean_text("kind")}) AS kinds
        FROM {table}))
"""


AUTHORITIES = _build_standardization_query("registry_entries", "entry_id")

UPDATED_AUTHORITIES = _build_standardization_query("registry_updates", "update_id")

STANDARD_NAMES = f"""
SELECT entry_id, authority_name_original, authority_name_standardized, authority_type
FROM ({AUTHORITIES})
"""

STANDARD_CODES = f"""
SELECT entry_id, authority_code, municipality_code, region_code, province_code FROM ({AUTHORITIES})
"""

TERRITORIAL_LEVELS = f"SELECT entry_id, territorial_level FROM ({AUTHORITIES})"

DIGITAL_ADDRESSES = f"SELECT entry_id, digital_address FROM ({AUTHORITIES})"

AUTHORITY_IDS = f"""
SELECT entry_id, authority_id, authority_code, authority_name_standardized FROM ({AUTHORITIES})
"""

DUPLICATE_FLAGS = f"""
SELECT entry_id, authority_id, authority_code,
    count(*) OVER (PARTITION BY authority_id) > 1 AS duplicate_id,
    count(*) OVER (PARTITION BY authority_code) > 1 AS duplicate_code
FROM ({AUTHORITIES})
"""

CLUSTERS = f"""
WITH RECURSIVE clues AS (
    SELECT entry_id, unnest([1, 2, 3]) AS kind, lower(unnest(
        [authority_code, regexp_replace({code("tax_code")}, '^0+$', ''), digital_address])) AS clue
    FROM ({AUTHORITIES})),
links AS MATERIALIZED (
    SELECT unnest([entry_id, hub]) AS one, unnest([hub, entry_id]) AS other
    FROM (SELECT *, min(entry_id) OVER (PARTITION BY kind, clue) AS hub FROM clues)
    WHERE clue <> ''),
reached(entry_id, start) AS (
    SELECT entry_id, entry_id FROM registry_entries
    UNION SELECT other, start FROM reached JOIN links ON one = entry_id WHERE start < other)
SELECT entry_id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY entry_id
"""

# DuckDB computes edit distance in bytes, so map each non-ASCII letter to a single-byte placeholder
# first. Canonical names are uppercase, so lowercase letters are safe to use as placeholders.
SIMILAR_NAMES = f"""
WITH names AS MATERIALIZED (
    SELECT DISTINCT municipality_code, authority_name_standardized AS name
    FROM ({AUTHORITIES}) WHERE authority_name_standardized <> ''),
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^ -~]')) AS letter FROM names)),
spelled AS MATERIALIZED (
    SELECT *, translate(name, (FROM wide), 'abcdefghijklmnopqrstuvwxyz') AS spelling FROM names)
SELECT municipality_code, a.name AS name_a, b.name AS name_b,
    CASE WHEN abs(strlen(a.spelling) - strlen(b.spelling)) <= 2
        THEN levenshtein(a.spelling, b.spelling)::INT END AS distance
FROM spelled a JOIN spelled b USING (municipality_code)
WHERE a.name < b.name AND distance <= 2
"""

MISSING_SHARES = f"""
SELECT unnest(['website', 'digital_address', 'municipality_code']) AS field,
    (count(*) - unnest([count(website), count(digital_address), count(municipality_code)]))
        / nullif(count(*), 0) AS missing_share
FROM ({AUTHORITIES})
"""

MOST_FREQUENT_TYPES = f"""
SELECT label AS authority_type, count(*) AS authority_count,
    row_number() OVER (ORDER BY count(*) DESC, label)::INT AS position
FROM (SELECT coalesce(authority_type, 'Tipologia non disponibile') AS label FROM ({AUTHORITIES}))
GROUP BY label QUALIFY position <= 15
"""

LARGEST_GROUPS = f"""
SELECT row_number() OVER (
        ORDER BY count(*) DESC, territorial_level, authority_type NULLS LAST)::INT AS position,
    territorial_level, authority_type, count(*) AS authority_count
FROM ({AUTHORITIES}) GROUP BY territorial_level, authority_type QUALIFY position <= 30
"""

REFERENCE_PERIOD = """
SELECT left(coalesce(max(retrieved_at), max(data_aggiornamento), ''), 10) FROM registry_entries
"""

MEASURE_CODES = (
    "['authority_count', 'website_available_share', 'digital_address_available_share']"
)

MEASURE_VALUES = (
    "[count(*)::DOUBLE, count(website) / count(*), count(digital_address) / count(*)]"
)

EXPORTED_FIELDS = """
SELECT file_format, entry_id,
    nullif(COLUMNS(* EXCLUDE (file_format, entry_id)), if(file_format = 'csv', '', NULL))
FROM (
    SELECT unnest(['parquet', 'csv', 'json']) AS file_format, entry_id, codice_ipa,
        denominazione_ente, codice_fiscale_ente, codice_comune_istat, indirizzo, sito_istituzionale
    FROM registry_entries)
"""
