"""Strict JSON parsing.

Spark's parser stops after the first value, so it accepts trailing content. To verify that the input
is exactly one value, it is wrapped in an array with a trailing sentinel, which must be parsed as
the second and last element. The sentinel is a hash of the input, so the input cannot spoof it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)
from civiclake.schemas import text_schema

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}


def read_json(text: ColumnOrName, schema: str, **options: str) -> Column:
    """Call `from_json` with single-quoted strings disallowed and no string length limit."""
    return F.from_json(text, schema, _PARSER_OPTIONS | options)


def quote_numbers(text: ColumnOrName) -> Column:
    """Quote every numeric literal in valid JSON, preserving its original formatting."""
    non_numeric_prefix = r"""(?:"(?:[^"\\]++|\\.)*+"|-I|[^"\d-]++)*+"""
    return F.regexp_replace(text, rf"\G({non_numeric_prefix})([\d.eE+-]++)", '$1"$2"')


def _invalidate_infinity_tokens(text: Column) -> Column:
    """Lowercase parser-specific infinity tokens so they fail to parse. For validation only."""
    for token in ("INF", "+Infinity"):
        text = F.replace(text, F.lit(token), F.lit(token.lower()))
    return text


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _ends_with_sentinel(elements: Column, text: Column) -> Column:
    return F.slice(elements, 2, 2).eqNullSafe(F.array(_sentinel(text)))


def is_json_value(value: ColumnOrName) -> Column:
    """Check that the text is exactly one JSON value, allowing duplicate keys, NaN and Infinity."""
    text = as_column(value)
    wrapped = F.concat(
        F.lit("["),
        _invalidate_infinity_tokens(text),
        F.lit(","),
        _sentinel(text),
        F.lit("]"),
    )
    return _ends_with_sentinel(read_json(wrapped, "array<string>"), text)


@reusable
def is_json_object(value: ColumnOrName) -> Column:
    """Check that the text is exactly one JSON object. Members are validated but not copied."""
    text = as_column(value)
    strict_text = _invalidate_infinity_tokens(text)
    wrapped = F.concat(
        F.lit("["), strict_text, F.lit(',{"__seal":'), _sentinel(text), F.lit("}]")
    )
    sentinels = read_json(wrapped, "array<struct<__seal: string>>")["__seal"]
    return text.rlike(r"\A\s*\{") & _ends_with_sentinel(sentinels, text)


def json_records(text: Column, fields: Sequence[str]) -> Column:
    """Extract each object's `fields` as strings, or null unless given exactly one array of objects.

    A single parse handles validation and extraction. Spark reformats all numbers except plain
    integers, so only input containing such numbers is parsed again to preserve the original digits.
    """
    wrapped = F.concat(
        F.lit('{"both":['), text, F.lit(',[{"__seal":'), _sentinel(text), F.lit("}]]}")
    )
    record_type = f"struct<{text_schema(*fields, '__seal')}>"
    schema = f"both array<array<{record_type}>>, damage string"
    is_strict = (_invalidate_infinity_tokens(text) == text) | is_json_value(text)
    needs_reparse = text.rlike(r'"\s*+:\s*+(?:-0|-?\d++[.eE])')

    def restore_numbers(record: Column, quoted_record: Column) -> Column:
        def select_field(name: str) -> Column:
            is_nested = record[name].startswith("[") | record[name].startswith("{")
            return (
                F.when(is_nested, record[name])
                .otherwise(quoted_record[name])
                .alias(name)
            )

        return F.struct(*map(select_field, [*fields, "__seal"]))

    def validate_and_extract(parsed: Column) -> Column:
        records = F.get(parsed.both, 0)
        sentinels = F.flatten(F.slice(parsed.both, 2, 2))["__seal"]
        is_single_value = (F.size(parsed.both) == 2) & (
            sentinels == F.array(_sentinel(text))
        )
        all_objects = F.forall(records, lambda item: item.isNotNull())
        restored = F.zip_with(
            records,
            read_json(quote_numbers(text), f"array<{record_type}>"),
            restore_numbers,
        )
        return F.when(
            parsed.damage.isNull() & is_single_value & all_objects & is_strict,
            F.when(needs_reparse, restored).otherwise(records),
        )

    return evaluate_once(
        read_json(wrapped, schema, columnNameOfCorruptRecord="damage"),
        validate_and_extract,
    )


def json_string(variant: Column) -> Column:
    """Extract a string from a variant, or return null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_boolean(variant: Column) -> Column:
    """Extract a boolean from a variant, or return null for any other type."""
    return F.when(
        F.schema_of_variant(variant) == "BOOLEAN", variant.try_cast("boolean")
    )


def json_integer(variant: Column) -> Column:
    """Extract an integer from a variant, or return null for fractional values and other types."""
    return F.regexp_replace(F.to_json(variant), r"\.0\z", "").try_cast("bigint")


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    text = as_column(content).cast("string")
    return F.when(F.is_valid_utf8(text), text)
