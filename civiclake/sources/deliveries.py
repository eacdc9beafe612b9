"""Checksum delivered files and decode their records into a fixed all-string schema.

Files of any size are decoded in splits (see `pieces`), but one invalid split rejects the whole
file. Spark's built-in readers cannot report which files they skipped, and match CSV columns by
position, while each delivery has its own header. CSV and JSON are decoded in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions import csv
from civiclake.functions.expressions import evaluate_once, first_true
from civiclake.functions.json import is_json_value, json_records, decode_utf8
from civiclake.operators.common.columns import with_columns_evaluated_once
from civiclake.operators.common.skew import adaptive_lookup
from civiclake.schemas import text_schema
from civiclake.sources.files import Folder, has_extension
from civiclake.sources.pieces import CSV, JSON, Syntax, split_text_files
from civiclake.sources.row_groups import (
    CORRUPT_FILE_ERRORS,
    split_parquet_files,
    read_parquet_split,
)
from civiclake.storage import checkpoint, stage

TABULAR_EXTENSIONS = ("csv", "parquet")


class DecodeResult(NamedTuple):
    """The `records` from valid files, and each rejected file's `path` and `reason` in `refused`.

    In addition to its fields and `path`, each record has a `place` that increases monotonically
    within its file, and `absent_columns`, which lists the fields missing from that file.
    """

    records: DataFrame
    refused: DataFrame

    def table(self) -> DataFrame:
        """Return the records with only `path` and the data columns."""
        return self.records.drop("place", "absent_columns")


@dataclass(frozen=True)
class Deliveries:
    """A set of files in a folder, listed once so that every step sees the same snapshot."""

    folder: Folder
    entries: DataFrame

    @classmethod
    def of(cls, folder: Folder) -> "Deliveries":
        """Create an instance from a checkpointed listing of all files in `folder`."""
        return cls(folder, checkpoint(folder.listing))

    def where(self, condition: Column) -> "Deliveries":
        """Filter files on `path`, `size` and `modified_at`. Excluded files are never opened."""
        return replace(self, entries=self.entries.where(condition))

    def fingerprints(self) -> DataFrame:
        """Return the listing with a `sha256` checksum and `size` renamed to `content_length`."""
        hashed = self.folder.spread(self.entries).withColumn(
            "sha256", self.folder.sha256()
        )
        return hashed.withColumnRenamed("size", "content_length")

    def inspect(self) -> DataFrame:
        """Return the fingerprints with a validation `verdict`: empty, invalid_json or accepted."""
        return self._judged(self.fingerprints(), F.col("content_length"))

    def verdicts(self) -> DataFrame:
        """Return each file's `path` and `verdict`. Only JSON files are opened."""
        return self._judged(self.entries, F.col("size")).select("path", "verdict")

    def tabular_records(
        self,
        fields: Sequence[str],
        key: str,
        null_tokens: Sequence[str] = presets.NULL_TOKENS,
    ) -> DecodeResult:
        """Decode CSV and Parquet files, matching columns by name. The `key` column is required."""
        parquet_files = self.entries.where(has_extension("parquet"))
        parquet_df = _decode_parquet(
            split_parquet_files(self.folder, parquet_files), fields, key
        )
        csv_df = _decode_csv(self._texts("csv", CSV), fields, key, null_tokens)
        return _split_valid_and_rejected(csv_df.unionByName(parquet_df))

    def json_records(self, fields: Sequence[str]) -> DecodeResult:
        """Decode .json files containing exactly one array of objects, keeping numbers verbatim."""
        return _split_valid_and_rejected(
            _decode_json(self._texts("json", JSON), fields)
        )

    def _judged(self, files: DataFrame, size: Column) -> DataFrame:
        invalid_json = (
            self._texts("json", JSON).where(~_is_valid_json()).groupBy("path").count()
        )
        errors = {"empty": size == 0, "invalid_json": F.col("count").isNotNull()}
        joined = files.join(invalid_json.hint("merge"), "path", "left")
        return joined.withColumn("verdict", first_true(errors, "accepted")).drop(
            "count"
        )

    def _texts(self, extension: str, syntax: Syntax) -> DataFrame:
        """Return file splits with their `text` (null if not UTF-8) and any error in `fault`."""
        splits = split_text_files(
            self.folder, self.entries.where(has_extension(extension)), syntax
        )
        errors = {
            "record_too_long": F.col("content").isNull(),
            "empty": F.length("content") == 0,
        }
        decoded = with_columns_evaluated_once(
            splits, text=decode_utf8("content"), fault=first_true(errors)
        )
        return decoded.drop("content")


def _is_valid_json() -> Column:
    """Check that a split is valid JSON. An empty partial split indicates an extra comma."""
    is_empty_part = F.col("is_part") & F.col("text").rlike(r"\A\s*+[\[{]\s*+[\]}]")
    return (is_json_value("text") & ~is_empty_part).eqNullSafe(True)


def _explode_records(
    splits: DataFrame, records: Column, *extra_columns: str
) -> DataFrame:
    """Explode valid splits into `record` rows with a `place`, keeping one row per invalid split."""
    is_valid = F.col("reason").isNull()
    exploded = F.posexplode_outer(F.when(is_valid, records)).alias("number", "record")
    return (
        splits.select("path", "is_part", "reason", "start", *extra_columns, exploded)
        .where(~is_valid | F.col("number").isNotNull())
        # Each record is at least one byte, so this increases monotonically across splits.
        .withColumn("place", F.col("start") + F.col("number"))
        .drop("start", "number")
    )


def _decode_csv(
    splits: DataFrame, fields: Sequence[str], key: str, null_tokens: Sequence[str]
) -> DataFrame:
    def parse_records(text: Column) -> Column:
        return F.when(csv.is_well_formed_csv(text), csv.split_csv_records(text))

    records = F.col("records")
    header = F.col("header")
    expected = F.lit(list(fields))
    text = csv.strip_byte_order_mark(F.col("text"))
    parsed = with_columns_evaluated_once(
        splits, records=evaluate_once(text, parse_records)
    ).drop("text")
    names = F.transform(
        csv.split_csv_fields(F.coalesce(F.get(records, 0), F.lit(""))), csv.unquote
    )
    errors = {
        "unreadable": records.isNull(),
        f"no_{key}_column": ~F.array_contains(header, key),
    }
    validated = with_columns_evaluated_once(parsed, header=names).withColumns(
        {
            "reason": F.coalesce("fault", first_true(errors)),
            "columns": F.transform(
                expected, lambda name: F.array_position(header, name).cast("int")
            ),
            "absent_columns": F.array_except(expected, header),
        }
    )
    data_records = F.slice(records, 2, F.size(records))
    exploded = _explode_records(validated, data_records, "absent_columns", "columns")

    selected = F.transform(
        "columns", lambda position: csv.unquote(F.get("written", position - 1))
    )
    cleaned = F.transform(
        selected, lambda value: F.when(~value.isin(*null_tokens), value)
    )
    tokenized = with_columns_evaluated_once(
        exploded, written=csv.split_csv_fields(F.col("record"))
    )
    values = {name: F.col("values")[i] for i, name in enumerate(fields)}
    decoded = with_columns_evaluated_once(tokenized, values=cleaned).withColumns(values)
    return decoded.drop("record", "columns", "written", "values")


def _decode_parquet(splits: DataFrame, fields: Sequence[str], key: str) -> DataFrame:
    def decode_split(split: dict) -> pa.Table:
        try:
            table = read_parquet_split(split, fields)
            columns = {
                name: table[name].cast(pa.string()) for name in table.column_names
            }
            reason = None if key in columns else f"no_{key}_column"
        except CORRUPT_FILE_ERRORS:
            reason = (
                "empty"
                if split["content"] == b"" and not split["is_part"]
                else "unreadable"
            )
        columns, num_rows = ({}, 1) if reason else (columns, len(table))
        missing = [name for name in fields if name not in columns]
        constants = {
            "path": pa.scalar(split["path"]),
            "is_part": pa.scalar(split["is_part"]),
            "absent_columns": pa.scalar(missing, pa.list_(pa.string())),
            "reason": pa.scalar(reason, pa.string()),
            **dict.fromkeys(fields, pa.scalar(None, pa.string())),
        }
        indices = np.zeros(num_rows, np.int32)
        repeated = {
            name: pa.repeat(value, 1).take(indices) for name, value in constants.items()
        }
        return pa.table(
            {"place": split["rows_before"] + np.arange(num_rows), **repeated, **columns}
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from decode_split(*batch[i : i + 1].to_pylist()).to_batches(
                    10_000
                )

    metadata_ddl = (
        "place bigint, path string, is_part boolean, absent_columns array<string>"
    )
    return splits.mapInArrow(
        decode_batches, f"{metadata_ddl}, {text_schema('reason', *fields)}"
    )


def _decode_json(splits: DataFrame, fields: Sequence[str]) -> DataFrame:
    records = F.col("records")
    # Only splits that yield no records are parsed again, to determine the rejection reason.
    errors = {
        "invalid_json": ~_is_valid_json(),
        "not_an_array_of_objects": records.isNull(),
    }
    has_no_records = records.isNull() | (F.size(records) == 0)
    parsed = with_columns_evaluated_once(
        splits, records=json_records(F.col("text"), fields)
    )
    validated = parsed.withColumn(
        "reason", F.coalesce("fault", F.when(has_no_records, first_true(errors)))
    )
    exploded = _explode_records(validated, records)
    return exploded.withColumns({name: F.col("record")[name] for name in fields}).drop(
        "record"
    )


def _split_valid_and_rejected(df: DataFrame) -> DecodeResult:
    df, reason = stage(df), F.col("reason")
    # If a file's splits fail for different reasons, corruption takes precedence over schema errors.
    primary_reason = F.min_by(reason, F.struct(reason.startswith("no"), reason)).alias(
        "reason"
    )
    errors = df.where(reason.isNotNull())
    records = df.where(reason.isNull()).drop("reason")
    rejected = errors.groupBy("path").agg(primary_reason)
    if errors.where("is_part").count():
        records = adaptive_lookup(records, rejected, ["path"], ["place"]).where(
            reason.isNull()
        )
    return DecodeResult(records.drop("reason", "is_part"), rejected)
