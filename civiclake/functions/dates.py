"""Date and year parsing for strings in mixed formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)
from civiclake.functions.text import clean_text

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_YEAR_LAST = r"\A([0-9]{1,2})([/.-])([0-9]{1,2})\2((?!0000)[0-9]{4})\z"


def leading_day(value: ColumnOrName) -> Column:
    """Parse the first ten characters of an ISO timestamp as a date, or return null if invalid."""
    text = as_column(value)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE}"), F.substring(text, 1, 10).try_cast("date")
    )


@reusable
def parse_date(value: ColumnOrName) -> Column:
    """Parse an ISO date (ignoring any time part) or a year-last date.

    Year-last dates are parsed day-first, falling back to month-first if that is invalid: 03/04/2024
    is in April and 12/25/2024 in December. Any other input returns null.
    """

    def parse(text: Column) -> Column:
        def parse_year_last(template: str) -> Column:
            return F.regexp_replace(text, _YEAR_LAST, template).try_cast("date")

        return F.when(
            text.rlike(rf"\A{_ISO_DATE}(?:[ T]|\z)"),
            F.substring(text, 1, 10).try_cast("date"),
        ).when(
            text.rlike(_YEAR_LAST),
            F.coalesce(parse_year_last("$4-$3-$1"), parse_year_last("$4-$1-$3")),
        )

    return evaluate_once(clean_text(value), parse)


def whole_year(period: ColumnOrName) -> Column:
    """Parse a period of exactly four digits as a year. Others, such as quarters, return null."""
    text = as_column(period)
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))
