"""Sorting, row numbering and top-k selection."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from civiclake import jvm, storage
from civiclake.functions.expressions import ColumnOrName
from civiclake.operators.common.columns import present_columns
from civiclake.session import get_shuffle_partitions

INPUT_ORDER = "_input_order"

# Target number of bytes per sort task, regardless of table size.
SORT_TASK_BYTES = 96 << 20

_FIELD_BYTES = 16
_OF_ANY_LENGTH = (ArrayType, BinaryType, MapType, StringType, StructType)

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def _file_metadata_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the source file's `_metadata` fields by name, or an empty dict if unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        return {
            name: metadata[name]
            for name in rows.select(metadata).schema[0].dataType.names
        }
    except AnalysisException:
        return {}


def with_input_order(rows: DataFrame) -> DataFrame:
    """Add the `INPUT_ORDER` column, a sort key that reproduces the input order.

    Rows read from files are ordered by path and position in the file, regardless of how Spark
    assigns files to tasks. Other rows are ordered by their position in the DataFrame.
    """
    metadata = _file_metadata_columns(rows)
    sort_key = F.monotonically_increasing_id()
    if "row_index" in metadata:
        sort_key = F.struct(metadata["file_path"], metadata["row_index"])
    elif metadata:
        sort_key = F.struct(
            metadata["file_path"], metadata["file_block_start"], sort_key
        )
    return rows.withColumn(INPUT_ORDER, sort_key)


def _estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the sort partition count by scanning the rows, as on-disk sizes are compressed."""
    renamed = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    var_length_cols = (
        field.name
        for field in renamed.schema
        if isinstance(field.dataType, _OF_ANY_LENGTH)
    )
    content = F.concat_ws("", *(F.col(name).cast("string") for name in var_length_cols))
    total_bytes = F.sum(F.octet_length(content) + _FIELD_BYTES * len(rows.columns))
    return math.ceil((renamed.agg(total_bytes).first()[0] or 0) / SORT_TASK_BYTES)


def sort_nulls_last(
    rows: DataFrame, keys: Sequence[str], ties: Sequence[str] | None = None
) -> DataFrame:
    """Apply a stable ascending sort with nulls last, ignoring keys missing from the schema.

    Ties are broken by the columns in `ties`, or by input order by default. Either way, a hot key
    can be split across tasks. Only Parquet provides a row index; any other input order is
    checkpointed, because a retried task might read its rows in a different order.

    The data size is estimated eagerly, and large inputs use more partitions than the session's
    shuffle partition setting.
    """
    keys = present_columns(rows, keys)
    if not keys:
        return rows
    if ties is None:
        indexed, ties = with_input_order(rows), [INPUT_ORDER]
        rows = (
            indexed
            if "row_index" in _file_metadata_columns(rows)
            else storage.checkpoint(indexed)
        )
    order = [F.asc_nulls_last(name) for name in (*keys, *ties)]
    num_partitions = _estimate_sort_partitions(rows)
    if num_partitions > get_shuffle_partitions(rows):
        return (
            rows.repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
            .drop(INPUT_ORDER)
        )
    return rows.orderBy(*order).drop(INPUT_ORDER)


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based `position` to a DataFrame of any size that is sorted without ties.

    The sort runs eagerly. Only per-partition row counts are collected to the driver.
    """
    df = jvm.materialize_shuffle(sorted_df)
    partition_id = F.spark_partition_id()
    sizes = dict(
        df.select(partition_id.alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    return df.withColumn(
        "position", offset + F.monotonically_increasing_id() % (1 << _ROW_BITS)
    )


def number_rows(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based `position`. Uses a single partition, so `df` must be of bounded size."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], count: int) -> DataFrame:
    """Return the top `count` rows of a DataFrame of any size, with their `position`."""
    return number_rows(rows.orderBy(*order).limit(count), order)


def top_rows_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top `count` rows of each group, with their rank in column `name`.

    A local top-k runs on each input partition first, so no task receives all of a large group.
    `order` must not produce ties.
    """

    def select_top_k(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        )
        return (
            candidates.withColumn(name, rank)
            .where(F.col(name) <= count)
            .drop(*extra_keys)
        )

    return select_top_k(
        select_top_k(
            rows.withColumn("_partition", F.spark_partition_id()), "_partition"
        )
    )
