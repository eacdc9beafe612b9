"""DuckDB SQL equivalents of the legal jobs."""

from civiclake.plans.fragments_sql import (
    NOT_WORD,
    SPACE,
    clean_text,
    parse_date,
    latest_records,
)
from civiclake.presets import ACT_TYPES, SCREENING_RULES

_PHRASES = {
    f"candidate_{name}": rule.pattern.replace(r"\s", SPACE).replace(r"\d", r"\p{Nd}")
    for name, rule in SCREENING_RULES.items()
}
_FLAGS = ", ".join(
    f"regexp_matches(concat(' ', provision_text, ' '), '(?i){NOT_WORD}(?:{pattern}){NOT_WORD}') "
    f"AS {flag}"
    for flag, pattern in _PHRASES.items()
)

FLAG_VALUES = f"[{', '.join(_PHRASES)}]"

FLAGGED_PROVISIONS = f"""
SELECT *, {_FLAGS}, list_bool_or({FLAG_VALUES}) AS candidate_for_review FROM legal_provisions
"""

LATEST_PROVISIONS = latest_records(f"({FLAGGED_PROVISIONS})", "provision_id")
_LATEST_ACTS = latest_records("legal_acts", "act_id")

FLAG_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY true_count DESC, flag)::INT AS position
FROM (
    UNPIVOT (SELECT count(nullif(COLUMNS('^candidate_'), false)) FROM ({FLAGGED_PROVISIONS}))
    ON * INTO NAME flag VALUE true_count)
"""

FLAG_PRECISION = f"""
SELECT flag, count(*) FILTER (raised) AS reviewed_count,
    count(*) FILTER (raised AND obliges) AS confirmed_count,
    confirmed_count / nullif(reviewed_count, 0) AS "precision",
    confirmed_count / nullif(count(*) FILTER (obliges), 0) AS recall
FROM (UNPIVOT {LATEST_PROVISIONS} ON COLUMNS('^candidate_') INTO NAME flag VALUE raised)
JOIN (
    SELECT provision_id, last(imposes_obligation ORDER BY reviewed_at, review_id) AS obliges
    FROM provision_reviews WHERE imposes_obligation IS NOT NULL GROUP BY ALL) USING (provision_id)
GROUP BY flag
"""

FLAGS_BY_ACT = f"""
SELECT act_id, title, count(provision_id) AS provision_count,
    count(*) FILTER (candidate_for_review) AS review_count,
    count(*) FILTER (candidate_mandatory_action) AS mandatory_action_count,
    count(*) FILTER (candidate_deadline) AS deadline_count,
    count(*) FILTER (candidate_sanction) AS sanction_count,
    review_count / nullif(provision_count, 0) AS review_share
FROM {_LATEST_ACTS} LEFT JOIN {LATEST_PROVISIONS} USING (act_id) GROUP BY act_id, title
"""

# DuckDB regexes lack lookaround, so capture adjacent word characters and drop matches with any.
DEADLINES = rf"""
SELECT provision_id, unnest(range(1, len(phrases) + 1))::INT AS occurrence, act_id,
    TRY_CAST(regexp_extract(unnest(phrases), '{SPACE}(\d{{1,9}}){SPACE}', 1) AS INT)
        AS deadline_days
FROM (
    SELECT *, list_filter(
        regexp_extract_all(
            provision_text, '(?i)[\pL\pN_]*{_PHRASES["candidate_deadline"]}[\pL\pN_]*'),
        lambda found: regexp_full_match(found, '(?i){_PHRASES["candidate_deadline"]}')) AS phrases
    FROM {LATEST_PROVISIONS})
"""

ACT_DATES = f"""
SELECT DISTINCT act_id, retrieved_at, days[1] AS publication_date, days[2] AS effective_date,
    days[3] AS repeal_date,
    (list_count(list_transform(texts, lambda x: {clean_text("x")})) - list_count(days))::INT
        AS unparsed_count
FROM (
    SELECT act_id, retrieved_at, [publication_date, effective_date, repeal_date] AS texts,
        list_transform(texts, lambda x: {parse_date("x")}) AS days
    FROM legal_acts)
"""

ACT_COUNTS_BY_YEAR = f"""
SELECT act_type, analysis_year,
    count(*) FILTER (year(publication_date) = analysis_year) AS published_count,
    count(*) FILTER (year(repeal_date) = analysis_year) AS repealed_count,
    count(*) FILTER (coalesce(effective_date, publication_date) <= make_date(analysis_year, 12, 31)
        AND coalesce(repeal_date > make_date(analysis_year, 12, 31), true)) AS in_force_count
FROM (
    SELECT lower({clean_text("act_type")}) AS act_type, dates.*,
        unnest(range(2022, 2027))::INT AS analysis_year
    FROM {_LATEST_ACTS} JOIN ({ACT_DATES}) dates USING (act_id, retrieved_at))
GROUP BY act_type, analysis_year
"""

_DATED_PROVISIONS = f"""(
    SELECT * REPLACE ({parse_date("valid_from")} AS valid_from, {parse_date("valid_to")} AS valid_to)
    FROM {LATEST_PROVISIONS} WHERE act_id IS NOT NULL)"""

AMENDMENTS = f"""
SELECT act_id, article, paragraph, letter, count(DISTINCT valid_from) - 1 AS amendment_count,
    min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from,
    (last_valid_from - first_valid_from) / nullif(amendment_count, 0) AS mean_days_between
FROM {_DATED_PROVISIONS} WHERE valid_from IS NOT NULL GROUP BY act_id, article, paragraph, letter
"""

# SQL cannot compute the minimal word-level diff, so this computes the net word count change.
AMENDMENT_NET_CHANGES = f"""
SELECT provision_id, previous_provision_id, act_id, valid_from, words - old_words AS words_gained,
    if(words_gained IS NULL, NULL, list_filter(flags, lambda it: it NOT IN old_flags))
        AS flags_gained,
    if(words_gained IS NULL, NULL, list_filter(old_flags, lambda it: it NOT IN flags)) AS flags_lost
FROM (
    SELECT *, lag(provision_id) OVER place AS previous_provision_id,
        lag(words) OVER place AS old_words, lag(flags) OVER place AS old_flags
    FROM (
        SELECT *, len(string_split({clean_text("provision_text")}, ' ')) AS words,
            list_sort(list_where({list(SCREENING_RULES)}, {FLAG_VALUES})) AS flags
        FROM {_DATED_PROVISIONS} WHERE valid_from IS NOT NULL
        QUALIFY provision_id = max(provision_id) OVER (
            PARTITION BY act_id, article, paragraph, letter, valid_from))
    WINDOW place AS (PARTITION BY act_id, article, paragraph, letter ORDER BY valid_from))
WHERE previous_provision_id IS NOT NULL
"""

VERSIONS_IN_FORCE = f"""
SELECT provision_id, act_id, article, paragraph, letter, valid_from, valid_to,
    count(*) OVER place AS applying_count, candidate_for_review
FROM {_DATED_PROVISIONS}
WHERE valid_from <= DATE '2025-12-31' AND coalesce(valid_to >= DATE '2025-12-31', true)
WINDOW place AS (PARTITION BY act_id, article, paragraph, letter)
QUALIFY row_number() OVER (place ORDER BY valid_from DESC, provision_id DESC) = 1
"""

_CITATION = rf"({'|'.join(ACT_TYPES)}) n\. ?(\d+)/(\d{{4}})"


def _extract_citations(text: str) -> str:
    """Return SQL that extracts one row per citation.

    The character after each year is duplicated so adjacent matches can share it as a boundary.
    """
    padded = rf"regexp_replace(lower(' ' || {clean_text(text)} || ' '), '(/\d{{4}})(.)', '\1\2\2', 'g')"
    matches = rf"regexp_extract_all({padded}, '[^\pL\pN]{_CITATION}[^\pL\pN]')"
    group_names = "['cited_type', 'cited_number', 'cited_year']"
    citations = f"list_transform({matches}, lambda x: regexp_extract(x, '{_CITATION}', {group_names}))"
    return f"unnest({citations}, recursive := true)"


_CITED_ACT_JOIN = f"""LEFT JOIN (
    SELECT lower({clean_text("act_type")}) AS cited_type, lower({clean_text("act_number")}) AS cited_number,
        lower({clean_text("act_year")}) AS cited_year, min(act_id) AS cited_act_id,
        arg_min_null({parse_date("repeal_date")}, act_id) AS repeal_date
    FROM {_LATEST_ACTS} GROUP BY ALL) USING (cited_type, cited_number, cited_year)"""

ACT_CITATIONS = f"""
SELECT act_id AS citing_act_id, cited_type, cited_number, cited_year, cited_act_id,
    count(*) AS mention_count
FROM (SELECT act_id, {_extract_citations("provision_text")} FROM {LATEST_PROVISIONS}) {_CITED_ACT_JOIN}
WHERE act_id IS NOT NULL GROUP BY ALL
"""

LEGAL_BASES = f"""
WITH procedures AS {latest_records("administrative_procedures", "procedure_id")}
SELECT DISTINCT procedure_id,
    cited_type || ' n. ' || cited_number || '/' || cited_year AS citation,
    cited_act_id AS act_id, repeal_date,
    CASE WHEN citation IS NULL THEN 'no_citation' WHEN cited_act_id IS NULL THEN 'unresolved'
        WHEN repeal_date <= DATE '2025-12-31' THEN 'repealed' ELSE 'not_repealed' END AS basis_state
FROM procedures
LEFT JOIN (SELECT procedure_id, {_extract_citations("legal_basis")} FROM procedures) USING (procedure_id)
{_CITED_ACT_JOIN}
"""

_ARTICLE_AND_CITATION = rf"(?:art\. ([^ ,]+), )?\b{_CITATION}\b"

RULE_CHANGES = f"""
WITH procedures AS {latest_records("administrative_procedures", "procedure_id")},
cited AS (
    SELECT procedure_id, unnest(regexp_extract(found, '{_ARTICLE_AND_CITATION}',
        ['cited_article', 'cited_type', 'cited_number', 'cited_year']))
    FROM procedures, unnest(
        regexp_extract_all(lower({clean_text("legal_basis")}), '{_ARTICLE_AND_CITATION}')) AS t(found)),
wordings AS (
    SELECT act_id, lower({clean_text("article")}) AS plain_article, valid_from,
        dense_rank() OVER (ORDER BY act_id, article, paragraph, letter) AS place,
        valid_from > min(valid_from) OVER (PARTITION BY act_id, article, paragraph, letter) AS new
    FROM {_DATED_PROVISIONS} WHERE valid_from IS NOT NULL),
covered AS (
    SELECT DISTINCT procedure_id, place, valid_from, new
    FROM cited {_CITED_ACT_JOIN}
    JOIN wordings ON act_id = cited_act_id AND cited_article IN ('', plain_article))
SELECT procedure_id, count(DISTINCT place) AS place_count,
    if(place_count > 0, count(*) FILTER (new), NULL) AS change_count,
    if(place_count > 0, count(DISTINCT valid_from) FILTER (new), NULL) AS change_day_count,
    max(valid_from) FILTER (new) AS last_change_date
FROM procedures LEFT JOIN covered USING (procedure_id) GROUP BY procedure_id
"""

CITATION_LINKS = f"""
SELECT DISTINCT citing_act_id, cited_act_id FROM ({ACT_CITATIONS})
WHERE citing_act_id <> cited_act_id AND citing_act_id IN (SELECT act_id FROM legal_acts)
"""

CITATION_DEPTHS = f"""
WITH RECURSIVE links AS MATERIALIZED ({CITATION_LINKS}),
direct AS MATERIALIZED (
    SELECT act_id, count(DISTINCT procedure_id) AS procedures FROM ({LEGAL_BASES})
    WHERE act_id IS NOT NULL GROUP BY act_id),
reached(act_id, depth) USING KEY (act_id) AS (
    SELECT act_id, 0 FROM direct
    UNION ALL
    SELECT DISTINCT cited_act_id, depth + 1 FROM reached JOIN links ON citing_act_id = act_id
    WHERE cited_act_id NOT IN (SELECT act_id FROM recurring.reached))
SELECT DISTINCT act_id, depth, coalesce(procedures, 0) AS procedure_count
FROM legal_acts LEFT JOIN reached USING (act_id) LEFT JOIN direct USING (act_id)
"""
