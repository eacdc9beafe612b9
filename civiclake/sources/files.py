"""Distributed listing, reading and writing of raw files on any file system that Spark supports.

Each file starts as a metadata row in a listing. Its content is read lazily, as a byte range, a
stream or a hash, so files can be of any size. `HadoopFiles.java` makes the file system calls.

Paths are untrusted, so characters that would allow path traversal, match metadata file names or be
invalid in Hadoop are percent-encoded on disk and decoded on read. If a file and a folder have the
same name, the one written later gets a collision marker, which is also removed on read.
"""

import io
import threading
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from importlib.resources import files as package_files
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake import storage
from civiclake.functions.expressions import any_of, named_struct
from civiclake.jvm import JavaObject, load_java
from civiclake.session import is_local, get_shuffle_partitions

CHUNK_BYTES = 4 << 20

# Non-data files left by writers: commit markers, temporary folders, checksums and partial copies.
_MARKERS = "(?:SUCCESS|COMMITTED|temporary|versions|spark_metadata)"
_SIDE_FILES = r"[^/]*\.(?:crc|partial)"
METADATA_FILE_PATTERN = rf"(?s)_{_MARKERS}|\.{_SIDE_FILES}|.*\._COPYING_"

_COLLISION_MARKER = "%00"

# (escape sequence, original text, regex matching where a path needs the escape)
_ESCAPES = (
    ("%25", "%", r"%(?=00|25|2E|2F|3A|5F)"),
    (_COLLISION_MARKER, "", r"\A\z"),
    ("%2E", ".", rf"(?<![^/])\.(?=(?:\.?|{_SIDE_FILES})(?![^/]))|\.(?=_COPYING_)"),
    ("%2F", "/", r"(?<![^/])/|/\z"),
    ("%3A", ":", r":"),
    ("%5F", "_", rf"(?<![^/])_(?={_MARKERS}(?![^/]))"),
)

# Listings of up to this many names are not worth parallelizing.
_FEW_NAMES = 1000
_NO_LIMIT = 2**63 - 1

_COMPILE_LOCK = threading.Lock()


def has_extension(*extensions: str) -> Column:
    """Check whether `path` ends with one of the extensions, ignoring its case."""
    return any_of(F.lower("path").endswith(f".{extension}") for extension in extensions)


def _escape_path(path: Column) -> Column:
    for escape, _, pattern in _ESCAPES:
        path = F.regexp_replace(path, pattern, escape)
    return F.concat(F.lit("/"), path)


def _unescape_path(name: Column) -> Column:
    for escape, character, _ in reversed(_ESCAPES):
        name = F.replace(name, F.lit(escape), F.lit(character))
    return F.substr(name, F.lit(2))


@lru_cache(maxsize=1)
def _load_hadoop_helper(spark: SparkSession) -> JavaObject:
    source = package_files(__package__).joinpath("HadoopFiles.java").read_text("utf-8")
    jar_path = f"{storage.new_scratch_path(spark, 'hadoop-files')}.jar"
    return load_java(spark, "civiclake.HadoopFiles", source, jar_path)


def _list_files(spark: SparkSession, root: str) -> JavaObject:
    with _COMPILE_LOCK:
        return _load_hadoop_helper(spark).below(spark, root.rstrip("/"))


class Folder:
    """The files under a folder, or a single file. The listing is never collected to the driver.

    `listing` holds each file's `path`, on-disk `name`, `size` and `modified_at`, and is built
    without opening any file. It includes empty files and excludes only names that match
    `exclude_pattern`. A single task traverses the tree until it has found one folder per task or
    more than `_FEW_NAMES` names, then the listing continues in parallel. On file systems that need
    a stat call per file, such as local disks and network shares, one task lists only the names in
    a large folder and the stat calls are distributed across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        exclude_pattern: str = METADATA_FILE_PATTERN,
    ):
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"No folder at {path}")
        root = storage.qualify_path(spark, path)
        seed_df = spark.range(1, numPartitions=1)
        cores = spark.sparkContext.defaultParallelism
        self.tasks = (
            cores if is_local(spark) else max(cores, get_shuffle_partitions(seed_df))
        )

        def build_entry(name: str, *file_stats: int | None) -> DataFrame:
            values = F.lit(name), *(F.lit(stat).cast("bigint") for stat in file_stats)
            return seed_df.select(*values).toDF("name", "size", "modified_ms")

        if storage.is_file(spark, path):
            root, _, name = root.rpartition("/")
            self.access = _list_files(spark, root)
            files_df = build_entry(f"/{name}", *storage.get_size_and_mtime(spark, path))
        else:
            self.access = _list_files(spark, root)
            root_df = build_entry("", None, None)
            top_level_df = self.access.list(
                root_df, exclude_pattern, self.tasks, _FEW_NAMES, _FEW_NAMES
            )
            names_df = self.access.list(
                self.spread(top_level_df),
                exclude_pattern,
                _NO_LIMIT,
                _NO_LIMIT,
                _FEW_NAMES,
            )
            files_df = self.access.list(
                self.spread(names_df), exclude_pattern, _NO_LIMIT, _NO_LIMIT, _NO_LIMIT
            )
        self.listing = files_df.select(
            _unescape_path(F.col("name")).alias("path"),
            "name",
            "size",
            F.timestamp_millis("modified_ms").alias("modified_at"),
        )

    def spread(self, entries_df: DataFrame) -> DataFrame:
        """Repartition entries across all tasks, as the rows are small but expensive to process."""
        return entries_df.repartition(self.tasks, "name")

    def bytes_between(self, start: Column, end: Column) -> Column:
        """Read a byte range from the file identified by each row's `name`."""
        offset = start.cast("bigint")
        length = (end - start).cast("bigint")
        return self.access.read(named_struct(name="name", offset=offset, length=length))

    def sha256(self) -> Column:
        """Hash the file identified by each row's `name`, using a small fixed-size buffer."""
        return self.access.sha256(F.struct("name"))

    def read(self, entries_df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add the full `content` of small files, or null for files that fail `condition`."""
        content = self.bytes_between(F.lit(0), F.col("size"))
        content = content if condition is None else F.when(condition, content)
        return (
            self.spread(entries_df).withColumn("content", content).drop("name", "size")
        )

    def stream(
        self, entries_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Read files as consecutive (`path`, `name`, `content`) chunk rows for `open_files`."""
        start = F.col("start")
        offsets = F.sequence(F.lit(0).cast("bigint"), "size", F.lit(chunk_bytes))
        content = self.bytes_between(start, F.least(start + chunk_bytes, "size"))
        chunks_df = self.spread(entries_df).withColumn("start", F.explode(offsets))
        return chunks_df.select("path", "name", content.alias("content"))


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[pa.Buffer]):
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readall(self) -> bytes:
        remaining, self._rest = self._rest, memoryview(b"")
        return b"".join([remaining, *self._chunks])

    def readinto(self, buffer: memoryview) -> int:
        while not self._rest and (chunk := next(self._chunks, None)) is not None:
            self._rest = memoryview(chunk).cast("B")
        num_bytes = min(len(buffer), len(self._rest))
        buffer[:num_bytes], self._rest = self._rest[:num_bytes], self._rest[num_bytes:]
        return num_bytes


def open_chunks(chunks: Iterator[pa.Buffer]) -> BinaryIO:
    """Wrap consecutive byte chunks in a non-seekable file-like object."""
    return io.BufferedReader(_ChunkReader(chunks))


def open_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    """Yield (path, reader) for each file from `Folder.stream`, sequentially within a task."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(
            batch["path"].to_pylist(), batch["name"].to_pylist(), batch["content"]
        )
    )
    for (path, _), file_chunks in groupby(chunks, lambda chunk: chunk[:2]):
        yield path, open_chunks(content.as_buffer() for *_, content in file_chunks)


def scan_files(
    spark: SparkSession, path: str, extensions: Sequence[str] = ()
) -> DataFrame:
    """Read the `path`, `modified_at` and full `content` of a single file or all files in a folder.

    The scan is recursive and includes empty files. With `extensions`, other files are not opened.
    """
    folder = Folder(spark, path)
    entries_df = folder.listing
    return folder.read(
        entries_df.where(has_extension(*extensions)) if extensions else entries_df
    )


def store_files(
    files_df: DataFrame,
    target_dir: str,
    reuse_days: float | None = None,
    origin: Folder | None = None,
    keep_times: bool = False,
) -> DataFrame:
    """Write each file byte for byte to its `path` when the returned DataFrame is evaluated.

    Bytes come from the row's `content`, or are streamed from the file in `origin` with the row's
    `name`. Rows where that column is null pass through without a write. The result replaces the
    column with `stored_as`, the on-disk name, and `reused`, which is true if an identical file at
    most `reuse_days` old already existed. With `keep_times`, modification times are set from
    `modified_at`. Tasks are safe to retry.
    """
    spark = files_df.sparkSession
    source_col = "content" if origin is None else "name"
    storage.make_folder(spark, target_dir)
    max_age_ms = F.lit(None if reuse_days is None else round(reuse_days * 86_400_000))
    modified_ms = (
        F.greatest(F.unix_millis("modified_at"), F.lit(0))
        if keep_times
        else F.lit(None)
    )
    write_request = named_struct(
        name=_escape_path(F.col("path")),
        source=source_col,
        modified_ms=modified_ms.cast("bigint"),
        reuse_since_ms=F.unix_millis(F.current_timestamp()) - max_age_ms.cast("bigint"),
    )
    outcome = _list_files(spark, storage.qualify_path(spark, target_dir)).store(
        F.when(F.col(source_col).isNotNull(), write_request),
        origin and origin.access,
        _COLLISION_MARKER,
    )
    return (
        files_df.withColumn("_outcome", outcome)
        .select("*", "_outcome.*")
        .drop(source_col, "_outcome")
    )


def unpack_files(files_df: DataFrame, target_dir: str) -> str:
    """Restore an archive table of files to a folder, preserving modification times if present."""
    stored_df = store_files(
        files_df, target_dir, keep_times="modified_at" in files_df.columns
    )
    stored_df.select("reused").write.format("noop").mode("append").save()
    return target_dir
