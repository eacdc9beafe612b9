"""DuckDB SQL equivalents of the indicator jobs."""

from civiclake.operators.indicators import CUBE_METHOD
from civiclake.plans.cubes_sql import CUBE_INDICATORS
from civiclake.plans.fragments_sql import clean_text, stable_id
from civiclake.plans.registry_sql import (
    AUTHORITIES,
    MEASURE_CODES,
    MEASURE_VALUES,
    REFERENCE_PERIOD,
)
from civiclake.presets import REGISTRY_MEASURES

REGISTRY_INDICATORS = f"""
WITH authorities AS MATERIALIZED ({AUTHORITIES}),
groups AS (
    SELECT 'Totale' AS label, count(*) AS size, {MEASURE_VALUES} AS measures
    FROM authorities HAVING size > 0
    UNION ALL
    SELECT coalesce(authority_type, 'Tipologia non disponibile'), count(*), {MEASURE_VALUES}
    FROM authorities GROUP BY authority_type)
SELECT {stable_id("indicator", "'ipa_entities'", "code", "label", clean_text("period"))} AS indicator_id,
    name || ' - ' || label AS indicator_name, 'administrative_registry_coverage' AS dimension,
    'nazionale' AS territorial_level, 'IT' AS territorial_code, 'Italia' AS territorial_name,
    period AS reference_period, value, unit, size AS observation_count,
    'ipa_entities' AS source_id, code AS indicator_code, 'authority_type' AS breakdown_name,
    label AS breakdown_value
FROM (
    SELECT label, size, ({REFERENCE_PERIOD}) AS period, unnest({MEASURE_CODES}) AS code,
        unnest(measures) AS value, unnest(['enti', 'quota', 'quota']) AS unit,
        unnest(['Numero di enti IPA', 'Quota di enti con sito istituzionale',
            'Quota di enti con indirizzo digitale']) AS name
    FROM groups)
"""

_METHODS = " ".join(
    f"WHEN '{measure.code}' THEN $${measure.method}$$" for measure in REGISTRY_MEASURES
)

ALL_INDICATORS = f"""
SELECT indicator_id, indicator_name, dimension, territorial_level, territorial_code,
    territorial_name, reference_period, value, unit, observation_count, source_id,
    official_url AS source_url, methodology, indicator_code, breakdown_name, breakdown_value,
    breakdown_code, unit_code, both_kinds.status
FROM (
    SELECT *, CASE indicator_code {_METHODS} END AS methodology FROM ({REGISTRY_INDICATORS})
    UNION ALL BY NAME
    SELECT *, $${CUBE_METHOD}$$ AS methodology FROM ({CUBE_INDICATORS})) both_kinds
LEFT JOIN source_catalogue USING (source_id)
"""

FIRST_INDICATORS = f"""
SELECT row_number() OVER (ORDER BY dimension, indicator_code, territorial_code, reference_period,
        breakdown_code NULLS LAST, indicator_id, value)::INT AS position,
    indicator_id, dimension, indicator_code, territorial_code, reference_period, breakdown_code,
    value
FROM ({ALL_INDICATORS}) QUALIFY position <= 20
"""
