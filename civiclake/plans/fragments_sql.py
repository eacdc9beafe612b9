"""DuckDB SQL expression builders shared by the job queries."""

import string

SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ]"
NOT_WORD = r"[^\pL\pN_]"

_FULL_WIDTH_LETTERS = "".join(
    chr(ord(letter) + 0xFEE0) for letter in string.ascii_letters
)


def clean_text(text: str) -> str:
    """Return SQL that normalizes Unicode and whitespace, mapping blank text to NULL.

    DuckDB has no NFKC, so common compatibility characters are replaced before applying NFC.
    """
    expanded = f"replace({text}, 'ﬁ', 'fi')"
    translated = (
        f"translate({expanded}, '{_FULL_WIDTH_LETTERS}', '{string.ascii_letters}')"
    )
    return f"nullif(trim(regexp_replace(nfc_normalize({translated}), '{SPACE}+', ' ', 'g')), '')"


def canonical_name(text: str) -> str:
    """Return SQL that cleans and uppercases a name and collapses separators to single spaces."""
    return (
        rf"trim(regexp_replace(upper({clean_text(text)}), '[ .,;:_/\\-]+', ' ', 'g'))"
    )


def code(text: str) -> str:
    """Return SQL that normalizes a code by removing a trailing `.0` and any spaces."""
    return rf"replace(regexp_replace({clean_text(text)}, '\.0$', ''), ' ', '')"


def stable_id(namespace: str, *values: str) -> str:
    """Return SQL that hashes already-cleaned values into a deterministic, namespaced ID."""
    parts = ", ".join(f"coalesce({value}, '')" for value in values)
    return f"'{namespace}_' || left(sha256(concat_ws('|', '{namespace}', {parts})), 20)"


def number(text: str) -> str:
    """Return SQL that parses text as a DOUBLE, yielding NULL if invalid or non-finite."""
    numeric_text = (
        rf"regexp_extract({text}, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')"
    )
    return f"nullif(nullif(TRY_CAST({numeric_text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def parse_date(text: str) -> str:
    """Return SQL that parses a date, trying ISO, day-first and month-first formats in order."""
    return rf"""list_transform([{clean_text(text)}], lambda t: CASE
        WHEN regexp_matches(t, '^0000-|^\d\d?\D\d\d?\D0000$') THEN NULL
        WHEN regexp_matches(t, '^\d{{4}}-\d\d-\d\d([ T]|$)') THEN TRY_CAST(t[:10] AS DATE)
        WHEN regexp_full_match(t, '\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.)\d{{4}}')
            THEN try_strptime(translate(t, '.-', '//'), ['%d/%m/%Y', '%m/%d/%Y'])::DATE
    END)[1]"""


def latest_records(table: str, key: str) -> str:
    """Return a subquery that deduplicates on `key`, keeping the most recently retrieved record."""
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY retrieved_at DESC)"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


def quality_flag(observation_count: str, coverage: str) -> str:
    """Return SQL that derives a metric's quality flag from its observation count and coverage."""
    return f"""CASE WHEN {observation_count} < 30 THEN 'insufficient_observations'
        WHEN {coverage} < 0.8::DOUBLE THEN 'limited_coverage' ELSE 'sufficient' END"""
