"""Read delivered Parquet files as splits: small files whole, large files by row group range.

Spark's built-in reader requires one schema for all files and cannot report which were corrupt.
"""

import io
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civiclake.sources.files import Folder
from civiclake.sources.pieces import MAX_PIECE_BYTES, piece_bytes, estimate_split_tasks

# Exceptions that reading a corrupt file can raise.
CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, LookupError, ValueError)

# A Parquet file ends with its little-endian footer length and four magic bytes.
_TAIL_BYTES = 8
_ROW_GROUP_RANGE_TYPE = pa.struct(
    {
        "groups": pa.list_(pa.int32()),
        **dict.fromkeys(("rows_before", "start", "end"), pa.int64()),
    }
)


def _plan_row_group_ranges(footer: bytes) -> list[dict]:
    """Batch consecutive row groups until each range is as large as the footer every split needs."""
    metadata = parquet.read_metadata(pa.BufferReader(footer))
    ranges = []
    row_offset = 0
    for index, group in enumerate(
        map(metadata.row_group, range(metadata.num_row_groups))
    ):
        if not group.num_rows:
            continue
        chunks = list(map(group.column, range(group.num_columns)))
        starts = [
            chunk.dictionary_page_offset or chunk.data_page_offset for chunk in chunks
        ]
        if not ranges or ranges[-1]["end"] - ranges[-1]["start"] >= len(footer):
            ranges.append(
                {"groups": [], "rows_before": row_offset, "start": min(starts)}
            )
        ranges[-1]["groups"].append(index)
        ranges[-1]["end"] = max(
            start + chunk.total_compressed_size for start, chunk in zip(starts, chunks)
        )
        row_offset += group.num_rows
    return ranges


def _try_plan_row_group_ranges(footers: pa.Array) -> pa.Array:
    def try_plan(footer: bytes | None) -> list[dict] | None:
        try:
            return _plan_row_group_ranges(footer) if footer else None
        except CORRUPT_FILE_ERRORS:
            return None

    return pa.array(
        [try_plan(footer.as_py()) for footer in footers],
        pa.list_(_ROW_GROUP_RANGE_TYPE),
    )


def _with_row_group_ranges(folder: Folder, files: DataFrame, tasks: int) -> DataFrame:
    """Return a row per row group range (`run`) with its `footer`. Both are null for small files."""
    size, footer_size = F.col("size"), F.col("reach")
    length_hex = F.hex(folder.bytes_between(size - _TAIL_BYTES, size - 4))
    length = F.conv(
        F.regexp_replace(length_hex, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
    ).cast("bigint")
    is_large = size > max(_TAIL_BYTES, piece_bytes(files))
    # If the length is out of bounds, use only the tail as the footer, which will fail to parse.
    read_size = F.when(
        footer_size <= F.least(size, F.lit(MAX_PIECE_BYTES)), footer_size
    ).otherwise(_TAIL_BYTES)
    footer = F.when(is_large, folder.bytes_between(size - read_size, size))
    ranges = F.arrow_udf(
        _try_plan_row_group_ranges, from_arrow_type(pa.list_(_ROW_GROUP_RANGE_TYPE))
    )("footer")
    return (
        files.withColumn("reach", F.when(is_large, length + _TAIL_BYTES))
        .withColumn("footer", footer)
        .select(*files.columns, "reach", F.explode_outer(ranges).alias("run"))
        .repartition(tasks, "name", "run.start")
        .withColumn("footer", footer)
    )


def split_parquet_files(folder: Folder, entries: DataFrame) -> DataFrame:
    """Return one row per split of the listed files, as input for `read_parquet_split`."""
    files = folder.spread(entries.select("path", "name", "size"))
    size = F.col("size")
    if tasks := estimate_split_tasks(folder, entries):
        files = _with_row_group_ranges(folder, files, tasks)
    else:
        types = {"footer": "binary", "run": from_arrow_type(_ROW_GROUP_RANGE_TYPE)}
        files = files.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in types.items()}
        )
    is_part = F.col("footer").isNotNull()
    # Clamp the range, since a corrupt footer may point outside the file.
    start = F.least(F.greatest("run.start", F.lit(0)), size)
    end = F.when(is_part, F.least(F.greatest("run.end", start), size)).otherwise(size)
    return files.select(
        "path",
        is_part.alias("is_part"),
        F.zeroifnull("run.rows_before").alias("rows_before"),
        "footer",
        "run.groups",
        start.alias("start"),
        F.when(end - start <= MAX_PIECE_BYTES, folder.bytes_between(start, end)).alias(
            "content"
        ),
    )


class _ByteRangeFile(io.BytesIO):
    """An in-memory byte range of a file, addressed by absolute file offsets."""

    def __init__(self, content: bytes, start: int):
        super().__init__(content)
        self._start = start

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._start + super().seek(
            offset - self._start * (whence == io.SEEK_SET), whence
        )

    def tell(self) -> int:
        return self._start + super().tell()


def read_parquet_split(split: dict, columns: Sequence[str]) -> pa.Table:
    """Read a split from `split_parquet_files` within a task, skipping any missing `columns`."""
    metadata = (
        parquet.read_metadata(pa.BufferReader(split["footer"]))
        if split["is_part"]
        else None
    )
    source = parquet.ParquetFile(
        _ByteRangeFile(split["content"], split["start"]), metadata=metadata
    )
    present_columns = [name for name in columns if name in source.schema_arrow.names]
    if split["is_part"]:
        return source.read_row_groups(
            split["groups"] or [], present_columns, use_threads=False
        )
    return source.read(present_columns, use_threads=False)
