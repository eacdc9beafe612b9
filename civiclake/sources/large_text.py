"""Read tables containing CSV or JSON files that are too large for a single task.

Spark cannot split a file whose records may span lines. Most CSV files have no multiline records,
which a scan for unclosed quotes confirms, so Spark can split them natively. Other CSV files and
JSON arrays are split by `pieces` and parsed with Spark's built-in functions, preserving file order.
"""

from collections.abc import Callable, Mapping
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from civiclake import jvm, storage
from civiclake.functions import csv
from civiclake.sources import pieces
from civiclake.sources.files import Folder, has_extension

_HIDDEN_FILE_PATTERN = r"(?s)_[^=]*|\..*|.*\._COPYING_"
# Lowercase names of the reader options that control which files belong to a table.
_FILE_FILTER_OPTIONS = set(
    "basepath modifiedafter modifiedbefore pathglobfilter recursivefilelookup".split()
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PATH_SEGMENTS_COLUMN = "_steps_of_path"


def is_large(spark: SparkSession, path: str) -> bool:
    """Check whether a table's size exceeds Spark's maximum partition size."""
    return storage.get_disk_usage(spark, path)[1] > jvm.get_max_partition_bytes(spark)


def has_one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Check that no CSV line has an unclosed quote or is whitespace-only (which Spark drops)."""
    line = F.col("value")
    needs_multiline = ~csv.is_well_formed_csv(line) | line.rlike(r"\A[\x00- ]++\z")
    return (
        spark.read.text(path, recursiveFileLookup=True).where(needs_multiline).isEmpty()
    )


def _raise_if_null(value: Column) -> Column:
    message = F.format_string("Cannot read %s from byte %d on", "path", "start")
    return F.coalesce(value, F.raise_error(message))


def _infer_partition_schema(
    spark: SparkSession, path: str, file_format: str
) -> StructType:
    """Infer partition columns with Spark's partition discovery, without opening any file."""
    return spark.read.load(path, file_format, "_unused string").schema[1:]


def _parse_partition_value(folder_name: Column) -> Column:
    """Decode the partition value from a `column=value` folder name."""
    encoded = F.regexp_extract(folder_name, "(?s)=(.*)", 1)
    value = F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
    )
    return F.when(encoded != _NULL_PARTITION, value)


def read_in_splits(
    spark: SparkSession,
    path: str,
    file_format: str,
    options: Mapping,
    read_unsplit: Callable[[], DataFrame],
    infer_schema: bool,
) -> DataFrame:
    """Read the same rows as `read_unsplit`, Spark's whole-file read, but in parallel splits.

    With `infer_schema`, schema inference is parallelized too. Partition folders such as `year=2026`
    become columns as usual. Compressed files and file filter options fall back to `read_unsplit`.
    """
    if _FILE_FILTER_OPTIONS & {name.lower() for name in options}:
        return read_unsplit()
    parser_options = {key: str(value) for key, value in options.items()}
    folder = Folder(spark, path, _HIDDEN_FILE_PATTERN)
    # Table paths follow Spark's escaping rules, not the ones used for deliveries.
    entries_df = storage.checkpoint(
        folder.listing.withColumn("path", F.substr("name", F.lit(2)))
    )
    segments = F.split("path", "/")
    file_depth = F.size(segments) - 1
    is_supported = F.bool_and(has_extension(file_format)) & (
        F.min(file_depth) == F.max(file_depth)
    )
    should_split, partition_depth = entries_df.agg(
        is_supported & (F.max("size") > jvm.get_max_partition_bytes(spark)),
        F.max(file_depth),
    ).first()
    if not should_split:
        return read_unsplit()
    partition_schema = (
        _infer_partition_schema(spark, path, file_format)
        if partition_depth
        else StructType()
    )
    if len(partition_schema) != partition_depth:
        return read_unsplit()
    text = csv.strip_byte_order_mark(_raise_if_null(F.col("content")).cast("string"))
    known_schema = partition_schema if infer_schema else read_unsplit().schema
    fields_by_name = {field.name.lower(): field for field in known_schema}
    partition_cols = {
        field.name: _parse_partition_value(F.col(_PATH_SEGMENTS_COLUMN)[depth]).cast(
            field.dataType
        )
        for depth, field in enumerate(
            fields_by_name[name.lower()] for name in partition_schema.names
        )
    }

    def resolve_data_schema(text_df: DataFrame) -> StructType:
        if infer_schema:
            return jvm.parse_text_column(text_df, file_format, parser_options).schema
        return StructType(
            [
                *dropwhile(
                    lambda field: field.name in partition_cols, known_schema[::-1]
                )
            ][::-1]
        )

    if file_format == "json":
        arrays_df = pieces.split_text_files(folder, entries_df, pieces.JSON)
        records = F.from_json(
            text, ArrayType(resolve_data_schema(arrays_df.select(text))), parser_options
        )
        parsed_df = arrays_df.select(
            F.inline(_raise_if_null(records)), segments.alias(_PATH_SEGMENTS_COLUMN)
        )
    else:
        splits_df = pieces.split_text_files(folder, entries_df, pieces.CSV)
        lines_df = splits_df.select(
            F.posexplode(csv.split_csv_records(text)),
            segments.alias(_PATH_SEGMENTS_COLUMN),
        )
        fields = F.from_csv(
            "col", resolve_data_schema(lines_df.select("col")).toDDL(), parser_options
        )
        parsed_df = lines_df.where("pos > 0").select(
            F.inline(F.array(fields)), _PATH_SEGMENTS_COLUMN
        )
    return parsed_df.withColumns(partition_cols).drop(_PATH_SEGMENTS_COLUMN)
