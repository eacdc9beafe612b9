"""DuckDB SQL reference implementations of the cube jobs."""

from civiclake.plans.fragments_sql import clean_text, number, stable_id
from civiclake.presets import COMPARED_GEOGRAPHIES, CUBE_DIMENSIONS


def _top_level_text(field: str) -> str:
    return (
        f"if(json_type(doc, '{field}') = 'VARCHAR', doc ->> '{field}', NULL) AS {field}"
    )


def _json_entries_query(field: str) -> str:
    return f"""
        SELECT document_id, entry.key AS place, entry.value ->> '$' AS {field}_text
        FROM documents, json_each(doc -> '{field}') AS entry
        WHERE json_type(doc, '{field}') IN ('ARRAY', 'OBJECT')"""


def _last_dimension_position(dimension: str) -> str:
    return f"len(plain_names) + 1 - list_position(list_reverse(plain_names), '{dimension}')"


def _ordinals_except(dimension: str) -> str:
    return f"list_filter(ordinals, lambda o, nth: nth IS DISTINCT FROM {_last_dimension_position(dimension)})"


_DIMENSION_COLUMNS = ", ".join(
    f"codes[{_last_dimension_position(name)}] AS {name}, labels[{_last_dimension_position(name)}] AS {name}_label"
    for name in CUBE_DIMENSIONS
)

_CODES = (
    "indicator_code",
    "breakdown_code",
    "unit_code",
    "territorial_code",
    "reference_period",
)

# The grid is built recursively, one dimension at a time, so there is no need to compute strides.
DECODED = f"""WITH RECURSIVE
documents AS MATERIALIZED (
    SELECT document_id, dataset_code, retrieved_at,
        if(regexp_matches(payload, '^\\s*[{{]'), TRY_CAST(payload AS JSON), NULL) AS doc,
        json_array_length(doc, 'id') > 0
            AND json_array_length(doc, 'id') = json_array_length(doc, 'size') AS well_listed
    FROM cube_documents),
dimensions AS MATERIALIZED (
    SELECT * EXCLUDE (declared), declared -> name -> 'category' AS category,
        CASE coalesce(json_type(category, 'index'), 'ABSENT') WHEN 'ABSENT' THEN 0
            WHEN 'ARRAY' THEN json_array_length(category, 'index')
            WHEN 'OBJECT' THEN len(json_keys(category, 'index')) END AS code_count
    FROM (
        SELECT document_id, doc -> 'dimension' AS declared, unnest(doc ->> '$.id[*]') AS name,
            TRY_CAST(unnest(doc ->> '$.size[*]') AS BIGINT) AS size,
            unnest(range(json_array_length(doc, 'id')::INT))::INT AS dimension_number
        FROM documents WHERE well_listed)),
catalog AS MATERIALIZED (
    SELECT document_id, dataset_code, retrieved_at,
        {_top_level_text("label")}, {_top_level_text("source")}, {_top_level_text("updated")},
        if(fault IS NULL, dimensions, NULL) AS dimension_count,
        if(fault IS NULL, cells::BIGINT, NULL) AS cell_count,
        CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN well_listed IS NOT true THEN 'bad_dimensions' ELSE fault END AS error
    FROM documents LEFT JOIN (
        SELECT document_id, count(*)::INT AS dimensions, product(size) AS cells,
            arg_min(CASE WHEN code_count IS NULL THEN 'bad_index'
                WHEN code_count IS DISTINCT FROM size THEN 'size_mismatch' END,
                dimension_number) AS fault
        FROM dimensions GROUP BY document_id) USING (document_id)),
releases AS MATERIALIZED (
    SELECT document_id, dataset_code, retrieved_at, dimension_count,
        row_number() OVER dataset AS turn, lag(document_id) OVER dataset AS previous_document_id,
        lead(document_id) OVER dataset AS next_document_id
    FROM catalog WHERE error IS NULL
    WINDOW dataset AS (PARTITION BY dataset_code ORDER BY retrieved_at NULLS FIRST, document_id)),
categories AS MATERIALIZED (
    SELECT document_id, dimension_number,
        (row_number() OVER (PARTITION BY document_id, dimension_number ORDER BY rank, id) - 1)::INT
            AS ordinal,
        name AS dimension_name, code, coalesce(labels[code], code) AS label, size
    FROM (
        SELECT d.*, entry.id, json_type(category, 'index') = 'ARRAY' AS listed,
            if(listed, entry.value ->> '$', entry.key) AS code,
            if(listed, 0, TRY_CAST(entry.value AS DOUBLE)) AS rank,
            TRY_CAST(category -> 'label' AS MAP(VARCHAR, VARCHAR)) AS labels
        FROM (FROM dimensions SEMI JOIN releases USING (document_id)) d,
            json_each(category -> 'index') AS entry)),
combinations(document_id, depth, position, dimension_names, ordinals, codes, labels) AS (
    SELECT document_id, 0, 0::BIGINT, []::VARCHAR[], []::INT[], []::VARCHAR[], []::VARCHAR[]
    FROM releases
    UNION ALL
    SELECT g.document_id, depth + 1, position * size + ordinal,
        dimension_names || [dimension_name], ordinals || [ordinal], codes || [code],
        labels || [label]
    FROM combinations g JOIN categories c
    ON c.document_id = g.document_id AND dimension_number = depth),
grid AS MATERIALIZED (
    SELECT r.*, g.* EXCLUDE (document_id), {number("value_text")} AS value, status_text AS status,
        list_transform(dimension_names, lambda name: lower(trim(
            regexp_replace(strip_accents(name), '[^A-Za-z0-9]+', '_', 'g'), '_'))) AS plain_names
    FROM combinations g JOIN releases r ON r.document_id = g.document_id AND depth = dimension_count
    LEFT JOIN ({_json_entries_query("value")}) v
    ON v.document_id = g.document_id AND v.place = position::VARCHAR
    LEFT JOIN ({_json_entries_query("status")}) s
    ON s.document_id = g.document_id AND s.place = position::VARCHAR),
observations AS (SELECT *, {_DIMENSION_COLUMNS} FROM grid WHERE value IS NOT NULL),
keyed AS (
    SELECT *, array_to_string(list_sort(list_transform(
        codes, lambda code, place: plain_names[place] || '=' || code)), '|') AS cell_key
    FROM grid WHERE value IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY document_id, cell_key)),
indicators AS (
    SELECT document_id, position,
        {stable_id("indicator", "'eurostat_egovernment'", *_CODES)} AS indicator_id,
        coalesce({clean_text("indic_is_label")}, indicator_code) AS indicator_name,
        'digital_public_services_context' AS dimension,
        if(territorial_code[:2] IN ('EU', 'EA'), 'european_aggregate', 'country')
            AS territorial_level,
        territorial_code, coalesce({clean_text("geo_label")}, territorial_code) AS territorial_name,
        reference_period, value, coalesce({clean_text("unit_label")}, unit_code) AS unit,
        1::BIGINT AS observation_count, 'eurostat_egovernment' AS source_id, indicator_code,
        'ind_type' AS breakdown_name,
        coalesce({clean_text("ind_type_label")}, breakdown_code) AS breakdown_value,
        breakdown_code, unit_code, status,
        {_ordinals_except("geo")} AS peers, {_ordinals_except("time")} AS series
    FROM (
        SELECT *, coalesce({clean_text("indic_is")}, 'unknown_indicator') AS indicator_code,
            coalesce({clean_text("ind_type")}, '') AS breakdown_code,
            coalesce({clean_text("unit")}, '') AS unit_code,
            coalesce({clean_text("geo")}, '') AS territorial_code,
            coalesce({clean_text("time")}, '') AS reference_period
        FROM observations WHERE next_document_id IS NULL))
"""

CATALOG = f"{DECODED} SELECT * EXCLUDE (retrieved_at) FROM catalog"

CODE_LISTS = f"{DECODED} SELECT * EXCLUDE (size) FROM categories"

FULL_GRID = f"""{DECODED}
SELECT document_id, position, dimension_names, codes, labels, value, status FROM grid
"""

OBSERVATIONS = f"""{DECODED}
SELECT document_id, position, dataset_code, retrieved_at, indic_is, indic_is_label, ind_type,
    ind_type_label, unit, unit_label, geo, geo_label, time, time_label, value, status
FROM observations
"""

COMPARED_OBSERVATIONS = f"""{DECODED}
SELECT document_id, position, dataset_code, indic_is, ind_type, unit, geo, time, value, status
FROM observations WHERE geo IN {COMPARED_GEOGRAPHIES} AND regexp_matches(time, '^202[2-6]')
"""

CUBE_INDICATORS = f"{DECODED} SELECT * EXCLUDE (peers, series) FROM indicators"

COMPARABLE_SERIES = f"""{DECODED},
by_code AS (
    FROM indicators QUALIFY CASE WHEN bool_or(upper(indicator_code) = 'I_IGOVANYS') OVER ()
        THEN upper(indicator_code) = 'I_IGOVANYS'
        ELSE indicator_code = min(indicator_code) OVER () END),
by_breakdown AS (
    SELECT *, upper(breakdown_code) IN ('IND_TOTAL', 'TOTAL') AS is_total FROM by_code
    QUALIFY is_total = bool_or(is_total) OVER ())
SELECT document_id, position, indicator_code, indicator_name, breakdown_code, unit_code, unit,
    territorial_code, territorial_name, reference_period, value
FROM by_breakdown QUALIFY (unit_code ILIKE 'PC%') = bool_or(unit_code ILIKE 'PC%') OVER ()
"""

_FIRST_VALUES = ", ".join(
    f"arg_min(value, turn) FILTER (territorial_code = '{code}') AS value_{code.lower()}"
    for code in COMPARED_GEOGRAPHIES
)

YEARS_BY_TERRITORY = f"""
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY indicator_code, territorial_code, reference_period,
        breakdown_code, document_id, position) AS turn
    FROM ({COMPARABLE_SERIES})
    WHERE territorial_code IN {COMPARED_GEOGRAPHIES} AND reference_period SIMILAR TO '[0-9]{{4}}')
SELECT reference_period::INT AS period_year, {_FIRST_VALUES},
    (SELECT indicator_name FROM ordered WHERE turn = 1) AS title,
    (SELECT unit FROM ordered WHERE turn = 1) AS unit
FROM ordered GROUP BY reference_period
"""

GAPS_TO_EUROPE = f"""{DECODED}
SELECT document_id, position, indicator_code, territorial_code, reference_period, value,
    european_value, value - european_value AS gap,
    count(*) OVER (PARTITION BY document_id, peers)::INT AS country_count,
    rank() OVER (PARTITION BY document_id, peers ORDER BY value DESC)::INT AS country_rank
FROM indicators LEFT JOIN (
    SELECT document_id, peers, arg_min(value, position) AS european_value
    FROM indicators WHERE territorial_code = 'EU27_2020' GROUP BY ALL) USING (document_id, peers)
WHERE territorial_level = 'country' AND territorial_code <> ''
"""

LINEAR_TRENDS = f"""{DECODED}
SELECT document_id, min(position) AS first_position, any_value(indicator_code) AS indicator_code,
    any_value(territorial_code) AS territorial_code, count(*) AS point_count,
    max(year) AS last_year, regr_slope(value, year) AS slope,
    regr_intercept(value, year) + slope * (last_year + 1) AS projected_value
FROM (
    SELECT *, TRY_CAST(reference_period AS INT) AS year FROM indicators
    WHERE reference_period SIMILAR TO '[0-9]{{4}}')
GROUP BY document_id, series HAVING count(DISTINCT year) >= 3
"""

MERGED_CELLS = f"""{DECODED}
SELECT dataset_code, cell_key, value, status, document_id, count(*) OVER cell AS release_count
FROM keyed WINDOW cell AS (PARTITION BY dataset_code, cell_key) QUALIFY turn = max(turn) OVER cell
"""

REVISIONS = f"""{DECODED}
SELECT document_id, dataset_code, previous_document_id,
    count(newer) FILTER (older IS NULL) AS added_cells,
    count(older) FILTER (newer IS NULL) AS removed_cells,
    count(*) FILTER (newer <> older) AS revised_cells,
    count(*) FILTER (newer = older) AS unchanged_cells,
    nullif(max(abs(newer - older)), 0) AS max_abs_revision
FROM releases LEFT JOIN (
    FROM (SELECT document_id, cell_key, value AS newer FROM keyed)
    FULL JOIN (SELECT next_document_id AS document_id, cell_key, value AS older FROM keyed)
    USING (document_id, cell_key)) USING (document_id)
WHERE previous_document_id IS NOT NULL GROUP BY ALL
"""

DEFINITION_CHANGES = f"""{DECODED},
axes AS (
    SELECT document_id, next_document_id, min(dimension_number) AS dimension_number, lower(trim(
        regexp_replace(strip_accents(name), '[^A-Za-z0-9]+', '_', 'g'), '_')) AS dimension_name
    FROM dimensions JOIN releases USING (document_id) GROUP BY ALL),
codes AS (
    SELECT document_id, next_document_id, axes.dimension_name, code, true AS listed,
        first({clean_text("label")} ORDER BY ordinal) AS label
    FROM axes JOIN categories USING (document_id, dimension_number) GROUP BY ALL),
sides AS (
    FROM (SELECT document_id, dimension_name, true AS has_new FROM axes)
    FULL JOIN (SELECT next_document_id AS document_id, dimension_name, true AS has_old FROM axes)
    USING (document_id, dimension_name)),
paired AS (
    SELECT document_id AS id, dimension_name AS axis, code, o.label AS old_label,
        n.label AS new_label, o.listed AS was_listed, n.listed AS is_listed
    FROM codes n FULL JOIN (SELECT * REPLACE (next_document_id AS document_id) FROM codes) o
    USING (document_id, dimension_name, code))
SELECT document_id, dataset_code, previous_document_id, dimension_name, code,
    CASE WHEN has_old IS NULL THEN 'dimension_added' WHEN has_new IS NULL THEN 'dimension_removed'
        WHEN is_listed AND was_listed IS NULL THEN 'code_added'
        WHEN was_listed AND is_listed IS NULL THEN 'code_removed'
        WHEN old_label IS DISTINCT FROM new_label THEN 'label_changed' END AS change_kind,
    old_label, new_label
FROM releases JOIN sides USING (document_id)
LEFT JOIN paired ON id = document_id AND axis = if(has_old AND has_new, dimension_name, NULL)
WHERE previous_document_id IS NOT NULL AND change_kind IS NOT NULL
"""
