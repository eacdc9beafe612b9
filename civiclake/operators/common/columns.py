"""Helpers for validating, adding and renaming DataFrame columns."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import named_struct
from civiclake.functions.text import normalize_column_name


def present_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` present in the DataFrame, in the order given."""
    columns = set(rows.columns)
    return [name for name in names if name in columns]


def absent_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` missing from the DataFrame, in the order given."""
    columns = set(rows.columns)
    return [name for name in names if name not in columns]


def require_columns(rows: DataFrame, names: Iterable[str], dataset: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise `ValueError` listing the missing columns."""
    if missing := absent_columns(rows, names):
        raise ValueError(f"{dataset} lacks required columns: {', '.join(missing)}")
    return rows


def with_optional_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add each missing column as a null string column."""
    null_columns = {
        name: F.lit(None).cast("string") for name in absent_columns(rows, names)
    }
    return rows.withColumns(null_columns) if null_columns else rows


def normalize_column_names(
    rows: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize all column names, then apply `renames`. Raise `ValueError` on duplicate names."""
    normalized = map(normalize_column_name, rows.columns)
    names = [(renames or {}).get(name, name) for name in normalized]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return rows if names == rows.columns else rows.toDF(*names)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Spark inlines projected expressions into the filters and lambdas that reference them, which
    would reparse a document for each reference. Generator output is never inlined.
    """
    return rows.select("*", F.inline(F.array(named_struct(**columns))))
