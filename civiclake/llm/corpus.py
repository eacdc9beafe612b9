"""Shared conventions and helpers for document operators.

A document DataFrame has an integer `doc_id` column and a `text` column. Operators preserve all
other columns. Output columns overwrite existing columns of the same name, and temporary columns
never collide with input columns.
"""

import itertools
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.functions.expressions import ColumnOrName
from civiclake.llm.arrays import iter_batch_slices, split_batches

WORD = r"[^\x20\x09-\x0D]+"

# Narrow transformations gain nothing from large batches, and small ones fit in the CPU cache.
_NARROW_BATCH_BYTES = 1 << 19


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_spare{suffix}") not in existing
    )


def flatten_last_struct(df: DataFrame) -> DataFrame:
    """Flatten the last column, a struct, overwriting any columns named the same as its fields."""
    struct_field = df.schema[-1]
    fields = {
        name: F.col(struct_field.name)[name] for name in struct_field.dataType.names
    }
    return df.withColumns(fields).drop(struct_field.name)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the maximum `text`. Rows with a null ID are all kept.

    If there are no duplicates, only the IDs are shuffled.
    """
    has_id = F.col("doc_id").isNotNull()
    by_id = docs.where(has_id).groupBy("doc_id")
    if by_id.count().where("count > 1").count() == 0:
        return docs
    deduplicated = by_id.agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
    return deduplicated.select("row.*").union(docs.where(~has_id))


def batched_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `batch_fn` to one batch of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(texts, _NARROW_BATCH_BYTES)
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in slices]
        )

    return F.arrow_udf(apply, return_type)


def with_positional_names(df: DataFrame, *exclude: str) -> DataFrame:
    """Rename every column not in `exclude` to `_<position>`."""
    return df.toDF(
        *(name if name in exclude else f"_{i}" for i, name in enumerate(df.columns))
    )


class AddedFields:
    """Columns computed by a task, declared in DDL and returned to Spark as a single struct."""

    def __init__(self, fields: str):
        self.struct = StructType.fromDDL(fields)
        self.arrow_fields = list(to_arrow_schema(self.struct))

    def schema_after(self, df: DataFrame) -> StructType:
        """Return the output schema of `attach` for batches of `df`."""
        return StructType(list(df.schema)).add("added", self.struct)

    def attach(self, batch: pa.RecordBatch | pa.Table, columns: Mapping):
        """Append the computed columns to a batch as a struct column."""
        arrays = [
            pa.array(columns[field.name], field.type) for field in self.arrow_fields
        ]
        struct_array = pa.StructArray.from_arrays(arrays, fields=self.arrow_fields)
        return batch.append_column("added", struct_array)


def extend(
    df: DataFrame, input_col: str, batch_fn: Callable[[pa.Array], Mapping], fields: str
) -> DataFrame:
    """Add the columns declared in `fields` by applying `batch_fn` to each batch of `input_col`."""
    renamed = with_positional_names(df, input_col)
    added_fields = AddedFields(fields)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _NARROW_BATCH_BYTES, input_col):
            yield added_fields.attach(batch, batch_fn(batch[input_col]))

    extended = renamed.mapInArrow(process_partition, added_fields.schema_after(renamed))
    return flatten_last_struct(extended.toDF(*df.columns, unused_column_name(df)))
