"""Data profiling helpers: null rates, largest groups and row counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.common.ranking import top_rows


def null_rates(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the fraction of null values in each field."""
    rates = (
        F.avg(F.col(field).isNull().cast("double")).alias(field) for field in fields
    )
    return df.agg(*rates).unpivot([], list(fields), "field", "missing_share")


def largest_groups(
    df: DataFrame, keys: Sequence[str], limit: int, count_col: str
) -> DataFrame:
    """Return the top `limit` groups by row count (`count_col`), breaking ties by ascending key."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return top_rows(sizes, [F.desc(count_col), *map(F.asc_nulls_last, keys)], limit)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `dataset_name` and `row_count` of each table."""
    counts = (
        df.agg(F.lit(name).alias("dataset_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
