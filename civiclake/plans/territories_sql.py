"""DuckDB SQL equivalents of the territorial comparison jobs."""

from civiclake.operators.registry.territories import COMPARISON_METHOD
from civiclake.plans.fragments_sql import quality_flag
from civiclake.plans.registry_sql import AUTHORITIES, MEASURE_VALUES, REFERENCE_PERIOD

_COVERAGE = f"""authorities AS MATERIALIZED ({AUTHORITIES}),
coverage AS (
    SELECT count(region_name) / count(*)
    FROM authorities LEFT JOIN region_codes USING (region_code))"""

_SHARES = """count(website) / count(*) AS website_share,
    count(digital_address) / count(*) AS digital_address_share"""

REGIONAL_COMPARISONS = f"""
WITH {_COVERAGE}
SELECT unnest(['Numero di enti IPA con sede nella regione',
        'Quota di enti IPA con sito istituzionale',
        'Quota di enti IPA con indirizzo digitale']) AS indicator_name,
    'regionale' AS territorial_level, region_code AS territorial_code,
    region_name AS territorial_name, ({REFERENCE_PERIOD}) AS reference_period,
    unnest({MEASURE_VALUES}) AS value, unnest(['enti', 'quota', 'quota']) AS unit,
    count(*) AS observation_count, (FROM coverage) AS coverage_rate, 1::BIGINT AS source_count,
    {quality_flag("count(*)", "(FROM coverage)")} AS quality_flag, source_id, source_url,
    $${COMPARISON_METHOD}$$ AS methodology_note
FROM authorities JOIN region_codes USING (region_code)
GROUP BY region_code, region_name, source_id, source_url
"""

REGIONAL_COVERAGE = f"""
SELECT row_number() OVER (
    ORDER BY quality_flag, observation_count, territorial_name)::INT AS position, *
FROM (
    SELECT DISTINCT territorial_name, observation_count, coverage_rate, quality_flag
    FROM ({REGIONAL_COMPARISONS}))
"""

ADDRESS_RANKING = f"""
SELECT territorial_code, territorial_name, value * 100 AS value_percent, observation_count,
    quality_flag, row_number() OVER (ORDER BY value DESC, territorial_code)::INT AS position
FROM ({REGIONAL_COMPARISONS}) WHERE indicator_name = 'Quota di enti IPA con indirizzo digitale'
"""

PROVINCE_LOOKUP_COMPARISONS = f"""
SELECT p.region_code, coalesce(any_value(r.region_name), p.region_code) AS region_name,
    count(*) AS authority_count, {_SHARES},
    count(*) FILTER (a.region_code <> p.region_code) AS reassigned_count,
    sum(count(p.region_code)) OVER () / sum(count(*)) OVER () AS coverage_rate,
    {quality_flag("authority_count", "coverage_rate")} AS quality_flag
FROM ({AUTHORITIES}) a LEFT JOIN province_codes p USING (province_code)
LEFT JOIN region_codes r ON r.region_code = p.region_code
GROUP BY p.region_code QUALIFY p.region_code IS NOT NULL
"""

TERRITORIAL_ROLLUP = f"""
WITH {_COVERAGE}
SELECT territorial_level, territorial_code, count(*) AS authority_count,
    count(DISTINCT authority_id) AS distinct_authorities, {_SHARES},
    {quality_flag("count(*)", "(FROM coverage)")} AS quality_flag
FROM (
    SELECT authority_id, website, digital_address,
        unnest(['nazionale', 'regionale', 'provinciale', 'comunale']) AS territorial_level,
        unnest(['IT', region_code, province_code, municipality_code]) AS territorial_code
    FROM authorities SEMI JOIN region_codes USING (region_code))
GROUP BY territorial_level, territorial_code
"""
