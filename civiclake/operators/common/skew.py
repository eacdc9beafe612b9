"""Joins and per-key aggregations that stay balanced under data skew.

Salted joins use a sort-merge join hint. Both sides grow with the data, and Spark can underestimate
their size too severely for an automatic broadcast to be safe.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName
from civiclake.jvm import get_broadcast_threshold
from civiclake.operators.common.columns import present_columns
from civiclake.session import get_shuffle_partitions
from civiclake.storage import checkpoint

_SALT = "_salt"


def num_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket count: several per shuffle partition, so they distribute evenly."""
    return 4 * get_shuffle_partitions(df)


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a deterministic salt column that is stable across task retries."""
    return df.withColumn(
        _SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(num_salt_buckets(df)))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on `keys` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order` (nulls sort first), with per-key `aggregates`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, "_latest.*", *aggregates)
    )


def latest_retrieved_per_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the most recently retrieved row."""
    return latest_per_key(df, [key], ["retrieved_at"])


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    agg_func: Callable[[ColumnOrName], Column],
    values: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add the per-key sum, minimum or maximum of `values` to each row; null keys are equal.

    `salt_cols` should vary between the rows of a key. The final aggregation processes only one
    partial result per key and salt.
    """
    salted = _with_salt(df, salt_cols)
    group_window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, _SALT)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .withColumns({name: agg_func(name).over(group_window) for name in values})
    )
    return null_safe_join(
        salted, aggregated.hint("merge"), [*keys, _SALT], "inner"
    ).drop(_SALT)


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` of any size with one row per key.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. `df` is read twice; checkpoint it if it is expensive to compute.
    """
    salted = _with_salt(df, salt_cols)
    replicated_lookup = salted.select(*keys, _SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated_lookup.hint("merge"), [*keys, _SALT], how).drop(_SALT)


def adaptive_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast-join `lookup` if its measured size fits the session's threshold, else use salting.

    `lookup` is read twice; checkpoint it if it is expensive to compute.
    """
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_lookup(df, lookup, keys, salt_cols, how)


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    flag_col: str = "is_duplicate",
) -> DataFrame:
    """Flag every row with a duplicate key, including the first occurrence; null keys are equal.

    Key columns missing from the schema are ignored; if all are missing, no rows are flagged.
    """
    keys = present_columns(df, keys)
    if not keys:
        return df.withColumn(flag_col, F.lit(False))
    group_key = F.struct(*keys).alias("_group")
    duplicate_keys = (
        df.groupBy(*keys).agg((F.count("*") > 1).alias(flag_col)).where(flag_col)
    )
    lookup = checkpoint(duplicate_keys.select(group_key, flag_col))
    flagged = adaptive_lookup(df.select("*", group_key), lookup, ["_group"], salt_cols)
    return flagged.drop("_group").fillna({flag_col: False})
