"""Read workbooks as one table. Tasks parse cells; Spark matches headers and validates layouts."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import presets, schemas
from civiclake.functions.expressions import first_true
from civiclake.functions.text import normalize_header
from civiclake.sources import xlsx
from civiclake.sources.files import Folder, has_extension, open_files
from civiclake.sources.pieces import piece_bytes, estimate_split_tasks
from civiclake.sources.sheet_pieces import unpack_in_splits
from civiclake.storage import checkpoint

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "damage": pa.string(),
    }
)
_ROWS_PER_BATCH = 2048
_ROWS_PER_BLOCK = 2048
_MAX_COLUMNS = 16384
# Approximate ratio of a workbook's uncompressed XML size to its file size.
_COMPRESSION_RATIO = 8


def _unpack(
    sheet: str | int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_sheet_rows() -> Iterator[dict]:
        for path, file in open_files(batches):
            content = file.read()
            try:
                for row_number, cells in xlsx.Sheet(content, sheet).rows():
                    yield {"path": path, "sheet_row": row_number, "cells": cells}
                yield {"path": path}
            except xlsx.CORRUPT_FILE_ERRORS as error:
                yield {"path": path, "damage": ascii(error)}

    rows = iter_sheet_rows()
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SHEET_ROW_SCHEMA)


def unpack_workbooks(files: DataFrame, sheet: str | int = 0) -> DataFrame:
    """Return the non-empty rows of one sheet per workbook, as `sheet_row` and `cells`.

    `files` holds file chunks, as produced by `Folder.stream`. Each task keeps one compressed file
    in memory at a time. Every file ends with a sentinel row without cells, whose `damage` column
    holds the read error, if any.
    """
    return files.select("path", "name", "content").mapInArrow(
        partial(_unpack, sheet),
        "path string, sheet_row int, cells array<string>, damage string",
    )


def read_sheet_rows(
    folder: Folder, entries: DataFrame, sheet: str | int = 0
) -> DataFrame:
    """Read the listed workbooks, parsing small ones whole and splitting large ones across tasks."""
    uncompressed_size = F.col("size") * _COMPRESSION_RATIO
    num_tasks = estimate_split_tasks(
        folder, entries.withColumn("size", uncompressed_size)
    )
    if not num_tasks:
        return unpack_workbooks(folder.stream(entries), sheet)
    is_large = uncompressed_size > piece_bytes(entries)
    small_file_rows = unpack_workbooks(folder.stream(entries.where(~is_large)), sheet)
    return small_file_rows.unionByName(
        unpack_in_splits(folder, entries.where(is_large), num_tasks, sheet)
    )


def inspect_workbook_layouts(
    sheet_rows: DataFrame,
    fields: Sequence[str] = schemas.REGISTRY_FIELDS,
    required: Sequence[str] = schemas.REQUIRED_REGISTRY_FIELDS,
) -> DataFrame:
    """Return each workbook's `headers`, normalized `names`, validation findings and `verdict`."""
    header_cells = F.max(F.when(F.col("sheet_row") == 1, F.col("cells")))
    workbooks = sheet_rows.groupBy("path").agg(
        F.max("damage").alias("damage"),
        F.coalesce(header_cells, F.array()).alias("headers"),
        F.count_if(F.col("sheet_row") > 1).alias("row_count"),
        F.max("sheet_row").alias("last_row"),
    )
    is_readable = F.col("damage").isNull()
    names = F.array_compact("names")
    findings = {
        "row_count": F.col("row_count"),
        "missing_required": F.sort_array(F.array_except(F.lit(list(required)), names)),
        "unknown_columns": F.sort_array(F.array_except(names, F.lit(list(fields)))),
    }
    failure_conditions = {
        "unreadable": ~is_readable,
        "no_rows": F.col("row_count") == 0,
        "header_clash": F.size(F.array_distinct(names)) < F.size(names),
        "missing_columns": F.size("missing_required") > 0,
    }
    return (
        workbooks.withColumn("names", F.transform("headers", normalize_header))
        .withColumns(
            {name: F.when(is_readable, finding) for name, finding in findings.items()}
        )
        .withColumn("verdict", first_true(failure_conditions, "ok"))
    )


def build_header_mapping(
    layouts: DataFrame, renames: Mapping[str, str] = presets.REGISTRY_COLUMN_NAMES
) -> DataFrame:
    """Map each header of each readable workbook to its normalized and canonical column names."""
    return (
        layouts.where(F.col("damage").isNull())
        .select("path", F.posexplode(F.arrays_zip("headers", "names")))
        .where(F.col("col.headers").isNotNull())
        .select(
            "path",
            (F.col("pos") + 1).alias("column_number"),
            F.col("col.headers").alias("header"),
            F.col("col.names").alias("normalized"),
            F.col("col.names").alias("renamed"),
        )
        .replace(dict(renames), subset=["renamed"])
    )


def _match_columns(
    sheet_rows: DataFrame, layouts: DataFrame, header_column: str, fields: Sequence[str]
) -> DataFrame:
    """Select `fields` from the data rows, using each workbook's own header positions.

    One workbook may hold most of the rows, so the join key includes a row block to avoid skew.
    """
    positions = F.transform(
        F.lit(list(fields)).cast("array<string>"),
        lambda name: F.array_position(header_column, name).cast("int") - 1,
    )
    cells = (F.get("cells", F.col("places")[index]) for index in range(len(fields)))
    blocks = F.expr(f"explode(sequence(0, last_row div {_ROWS_PER_BLOCK})) AS block")
    return (
        sheet_rows.where(F.col("sheet_row") > 1)
        .withColumn("block", F.expr(f"sheet_row div {_ROWS_PER_BLOCK}"))
        .join(
            layouts.select("path", positions.alias("places"), blocks), ["path", "block"]
        )
        .select(
            "path",
            "sheet_row",
            *(cell.alias(name) for cell, name in zip(cells, fields)),
        )
    )


def extract_workbook_records(
    sheet_rows: DataFrame,
    layouts: DataFrame,
    fields: Sequence[str] = schemas.REGISTRY_FIELDS,
    null_tokens: Sequence[str] = presets.NULL_TOKENS,
) -> DataFrame:
    """Return the data rows of workbooks with a valid layout, with `fields` as string columns."""
    records = _match_columns(
        sheet_rows, layouts.where("verdict = 'ok'"), "names", fields
    )
    return records.replace(list(null_tokens), None, list(fields))


def read_sheets(spark: SparkSession, path: str, sheet: str | int = 0) -> DataFrame:
    """Read a sheet from a workbook or folder of workbooks as strings, keeping the raw headers."""
    folder = Folder(spark, path)
    entries = checkpoint(folder.listing.where(has_extension("xlsx")))
    sheet_rows = checkpoint(read_sheet_rows(folder, entries, sheet))
    layouts = checkpoint(inspect_workbook_layouts(sheet_rows, required=()))
    if invalid := layouts.where(
        F.col("verdict").isin("unreadable", "header_clash")
    ).first():
        raise ValueError(
            f"Cannot read workbook {invalid.path}: {invalid.damage or invalid.verdict}"
        )
    columns = (
        layouts.select(F.posexplode("headers").alias("place", "header"))
        .dropna()
        .groupBy("header")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "header")
        .take(_MAX_COLUMNS + 1)
    )
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(
            f"The workbooks at {path} have more headers than one sheet can hold"
        )
    headers = [column.header for column in columns]
    records = _match_columns(sheet_rows, layouts, "headers", headers)
    return records.toDF("_path", "_sheet_row", *headers).drop("_path", "_sheet_row")
