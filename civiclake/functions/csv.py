"""Strict CSV parsing.

A field that starts with a quote must end at the next unescaped (not doubled) quote. In unquoted
fields, a quote is a literal character. Spark's built-in parser silently accepts malformed quoting
and requires the number of columns up front.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf"{_QUOTED}|[^,]*+"
# Both patterns skip ahead to the next quote and only then use a lookbehind to detect a field start.
_WELL_FORMED = rf'\A(?:[^"]++|(?<![^,\r\n]){_QUOTED}(?![^,\r\n])|(?<=[^,\r\n])")*+\z'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_well_formed_csv(text: Column) -> Column:
    """Check that every quoted field is terminated and ends at its closing quote."""
    return ~text.contains('"') | text.rlike(_WELL_FORMED)


def split_csv_records(text: Column) -> Column:
    """Split CSV text into raw records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
