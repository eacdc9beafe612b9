"""Number and boolean parsing. Missing or invalid values are never coerced to zero or false."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)
from civiclake.functions.text import clean_lower, clean_text, has_text

_PLAIN_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def plain_number(value: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation, or return null if invalid.

    A bare cast would also accept "1d", "0x1p3", "NaN" and "Infinity".
    """
    text = as_column(value)
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER) & (F.abs(number) < float("inf")), number)


@reusable
def parse_number(value: ColumnOrName) -> Column:
    """Clean manually entered text, then parse it with `plain_number`."""
    return evaluate_once(clean_text(value), plain_number)


@reusable
def parse_italian_number(value: ColumnOrName, strict: bool = False) -> Column:
    """Parse Italian-formatted amounts such as "€ 1.234,56" or "12,5%".

    Periods are thousands separators only when a decimal comma is present, so "1.234" is 1.234.
    Non-numeric text returns null or, with `strict`, raises an error that includes the value.
    """

    def normalize_separators(amount: Column) -> Column:
        return F.when(amount.contains(","), F.translate(amount, ",.", ".")).otherwise(
            amount
        )

    text = as_column(value).cast("string")
    stripped = F.translate(clean_text(text), "€% ", "")
    number = evaluate_once(evaluate_once(stripped, normalize_separators), plain_number)
    if not strict:
        return number
    parse_error = F.raise_error(F.format_string("Not a valid amount: '%s'", text))
    return F.coalesce(number, F.when(has_text(text), parse_error))


@reusable
def parse_yes_no(value: ColumnOrName) -> Column:
    """Parse cleaned "true" or "false" case-insensitively. Any other value returns null."""
    boolean_map = F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))
    return F.try_element_at(boolean_map, clean_lower(value))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is zero or either value is missing."""
    return F.nanvl(
        F.try_divide(as_column(numerator).cast("double"), denominator), F.lit(None)
    )


def null_if_negative(value: ColumnOrName) -> Column:
    """Replace negative values with null. Negative fees and deadlines are data-entry errors."""
    number = as_column(value)
    return F.when(number >= 0, number)
