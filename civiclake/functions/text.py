"""Cleaning and normalization of manually entered text, names, codes and headers.

Spark has no Unicode normalization function, so these expressions call the ICU library that ships
with Spark 4 through `reflect`. That is about three times faster than a pandas UDF and needs no
Python worker. Spark treats the call as nondeterministic, so select a cleaned column before
aggregating or joining on it.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)

# Unicode whitespace, for use inside a regex character class.
WHITE_SPACE = r"\s\x1c-\x1f\x85\p{Z}"

# Fast path: words of printable ASCII or accented Latin letters separated by single spaces.
# Most values match this pattern, and cleaning would leave them unchanged.
_ALREADY_CLEAN = r"\A[!-~À-ÿ]++(?: [!-~À-ÿ]++)*+\z"


def _normalize_unicode(text: Column, method: str) -> Column:
    """Apply NFKC ("compose") or NFKD ("decompose") normalization. The text must be non-null."""
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit(True)
    )


def has_text(value: ColumnOrName) -> Column:
    """Check whether the value contains a non-whitespace character. Null input returns null."""
    return as_column(value).rlike(f"[^{WHITE_SPACE}]")


@reusable
def clean_text(value: ColumnOrName) -> Column:
    """Apply NFKC, collapse and trim whitespace, and convert blank strings to null."""
    text = as_column(value).cast("string")
    whitespace_pattern = f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE}&&[^ ]]"
    cleaned = F.trim(
        F.regexp_replace(_normalize_unicode(text, "compose"), whitespace_pattern, " ")
    )
    return F.when(text.rlike(_ALREADY_CLEAN), text).when(has_text(text), cleaned)


@reusable
def clean_lower(value: ColumnOrName) -> Column:
    """Clean and lowercase text, for case-insensitive categorical values."""
    return F.lower(clean_text(value))


@reusable
def canonical_name(value: ColumnOrName) -> Column:
    """Normalize a name for matching by uppercasing it and replacing separators with spaces.

    Accents, apostrophes and legal forms are preserved. Separator-only input becomes an empty string.
    """
    separators = r" *+[.,;:_/\\-][ .,;:_/\\-]*"
    return F.trim(F.regexp_replace(F.upper(clean_text(value)), separators, " "))


@reusable
def clean_code(value: ColumnOrName, width: int | None = None) -> Column:
    """Fix spreadsheet artifacts in codes: a trailing ".0", extra spaces and dropped leading zeros.

    With `width`, shorter codes are zero-padded after any sign. Longer codes are never truncated.
    """
    cleaned = F.regexp_replace(clean_text(value), r"\.0\z| ", "")
    if not width:
        return cleaned

    def zero_pad(code: Column) -> Column:
        sign = F.substring(code, 1, 1)
        padded_digits = F.lpad(F.substring(code, 2, width), width - 1, "0")
        return (
            F.when(F.length(code) >= width, code)
            .when(sign.isin("+", "-"), F.concat(sign, padded_digits))
            .otherwise(F.lpad(code, width, "0"))
        )

    return evaluate_once(cleaned, zero_pad)


def normalize_header(value: ColumnOrName) -> Column:
    """Normalize a header to ASCII snake_case: "Città (sede)" becomes "citta_sede"."""
    header = as_column(value)
    unaccented = F.regexp_replace(_normalize_unicode(header, "decompose"), r"\p{M}", "")
    words = F.regexp_extract_all(unaccented, F.lit("[A-Za-z0-9]+"), 0)
    return F.when(header.isNotNull(), F.lower(F.array_join(words, "_")))


def normalize_column_name(name: str) -> str:
    """Normalize a schema column name in Python, using the same rules as `normalize_header`."""
    decomposed = unicodedata.normalize("NFKD", name)
    marks = {
        ord(char): None for char in decomposed if unicodedata.category(char)[0] == "M"
    }
    return "_".join(re.findall("[A-Za-z0-9]+", decomposed.translate(marks))).lower()


def with_word_boundaries(pattern: str) -> str:
    """Wrap a Java regex so that matches cannot be adjacent to a letter, digit or underscore."""
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"
