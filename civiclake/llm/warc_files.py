"""Read and write WARC files with one `record` per row. Each task streams its own files."""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.llm.warc import (
    RECORD_END,
    MalformedRecord,
    Message,
    parse_content_length,
)
from civiclake.sources.files import Folder, has_extension, open_files, unpack_files

ARCHIVE_BYTES = 32 << 20

_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 20


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the records of an uncompressed archive.

    Corrupt data is yielded as an unparseable chunk, and reading resumes at the next line that
    starts a record. A truncated stream yields its partial last record.
    """
    buffer = bytearray()
    try:
        while line := stream.readline(_READ_BYTES):
            if buffer and (line.startswith(b"WARC/") or len(buffer) > _READ_BYTES):
                yield bytes(buffer)
                buffer.clear()
            if buffer or line.strip():
                buffer += line
            if buffer and not line.strip():
                try:
                    end = len(buffer) + parse_content_length(
                        Message.parse(buffer, "WARC").by_name()
                    )
                except MalformedRecord:
                    continue
                while chunk := stream.read1(min(end - len(buffer), _READ_BYTES)):
                    buffer += chunk
                yield bytes(buffer) + RECORD_END * (len(buffer) == end)
                buffer.clear()
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield bytes(buffer)
    else:
        if buffer:
            yield bytes(buffer)


def _batch_by_size(items: Iterable[bytes], target_bytes: int) -> Iterator[list[bytes]]:
    """Batch consecutive items, yielding each batch once it reaches `target_bytes`."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        if (batch_bytes := batch_bytes + len(item)) >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, stream in open_files(batches):
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        for records in _batch_by_size(split_records(stream), _BATCH_BYTES):
            yield pa.record_batch({"path": [path] * len(records), "record": records})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc, .wat, .wet and .gz files under a directory as (`path`, `record`) rows."""
    folder = Folder(spark, path)
    archives = folder.listing.where(has_extension("warc", "wat", "wet", "gz"))
    return folder.stream(archives).mapInArrow(_read_files, "path string, record binary")


def write_archives(
    records: DataFrame,
    output_dir: str,
    suffix: str = "warc.gz",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write each non-null `record` as a separate gzip member. `output_dir` must be new or empty.

    Records are hash-partitioned into files of about `archive_bytes` before compression and sorted
    within each file, so task retries produce identical output. `records` is scanned twice.
    """
    if any(storage.list_child_names(records.sparkSession, output_dir)):
        raise FileExistsError(
            f"Refusing to write archives to {output_dir}: it is not empty"
        )
    records = records.select("record").dropna()
    total_bytes = records.agg(F.sum(F.length("record"))).first()[0] or 0
    file_index = F.pmod(F.xxhash64("record"), F.lit(1 + total_bytes // archive_bytes))

    def build_archive(group: pa.Table) -> pa.Table:
        members = (
            gzip.compress(record, 6, mtime=0)
            for record in sorted(group["record"].to_pylist())
        )
        return pa.table({"path": group["path"][:1], "content": [b"".join(members)]})

    with_path = records.withColumn(
        "path", F.format_string("part-%08d.%s", file_index, F.lit(suffix))
    )
    unpack_files(
        with_path.groupBy("path").applyInArrow(
            build_archive, "path string, content binary"
        ),
        output_dir,
    )
    storage.touch(records.sparkSession, storage.join_path(output_dir, "_SUCCESS"))
