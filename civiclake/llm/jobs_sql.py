"""Simple DuckDB reference queries for the exact (non-approximate) parts of the corpus jobs."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER_TEXT = f"translate(text, {_UPPER}, lower({_UPPER}))"


def _words_sql(text_expr: str = "text") -> str:
    return f"SELECT *, regexp_extract_all(coalesce({text_expr}, ''), {_WORD}) AS w FROM documents"


def _windows_sql(width: int) -> str:
    return f"""
        SELECT doc_id, start, array_to_string(w[start:start + {width - 1}], ' ') AS content
        FROM (SELECT doc_id, w, unnest(range(1, len(w) - {width - 2})) AS start FROM words)"""


TEXT_MEASURES = f"""
    WITH words AS ({_words_sql()}),
    repeated AS (
        SELECT doc_id, start FROM ({_windows_sql(8)})
        QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY ALL),
    lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS repeats
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
        WHERE regexp_matches(line, {_WORD}) GROUP BY ALL)
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeats, 0) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM words LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)"""

WORDS_OUTSIDE_REPEATED_PASSAGES = f"""
    WITH words AS ({_words_sql()}),
    later AS (
        SELECT doc_id, start FROM ({_windows_sql(20)})
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1),
    removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
        FROM (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM words)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM words LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE words AS ({_words_sql(_LOWER_TEXT)}),
    shingles AS (
        SELECT doc_id, content FROM ({_windows_sql(5)})
        UNION SELECT doc_id, array_to_string(w, ' ') FROM words WHERE len(w) BETWEEN 1 AND 4),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.content = b.content AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
    FROM reached r GROUP BY doc_id"""

_PLAIN_WORDS = rf"regexp_extract_all(coalesce({_LOWER_TEXT}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w"

BENCHMARK_OVERLAP = f"""
    WITH words AS (SELECT doc_id, {_PLAIN_WORDS} FROM documents),
    items AS (SELECT item_id, {_PLAIN_WORDS}, least(len(w), 10) AS width FROM benchmark),
    item_windows AS (
        SELECT item_id, array_to_string(w[start:start + width - 1], ' ') AS content
        FROM (SELECT *, unnest(range(1, len(w) - width + 2)) AS start FROM items WHERE width > 0)),
    windows AS (
        SELECT doc_id, start, width, array_to_string(w[start:start + width - 1], ' ') AS content
        FROM (SELECT *, unnest(range(1, len(w) - width + 2)) AS start
            FROM words, (SELECT DISTINCT width FROM items WHERE width > 0))),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
            FROM windows JOIN item_windows USING (content))
        GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
        sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM words LEFT JOIN hits USING (doc_id)"""
