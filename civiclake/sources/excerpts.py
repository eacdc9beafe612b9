"""Read selected parts of indexed archives using byte-range reads.

Readers for these formats need random access, but Python workers cannot access Hadoop file systems.
The reader therefore runs on prefetched byte ranges (`excerpts`). If it requests a missing range,
it is aborted and retried after Spark fetches that range. Each pass handles all files at once. Once
located, each part is streamed through a single task. No task buffers a whole file or a whole part.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civiclake.functions.expressions import named_struct
from civiclake.sources.files import CHUNK_BYTES, Folder, open_chunks
from civiclake.storage import checkpoint

EXCERPT_BYTES = 1 << 16

_RANGE = {"start": pa.int64(), "end": pa.int64()}
_FINDINGS = pa.struct(
    {
        "lacking": pa.struct(_RANGE),
        "parts": pa.list_(pa.struct({"part": pa.string(), **_RANGE})),
    }
)

# Reads an archive's index and returns the start and end offsets of each required part by name.
Locator = Callable[[BinaryIO], Mapping[str, tuple[int, int]]]


class _RangeNotFetchedError(Exception):
    """Raised on a read of an unfetched byte range. `args` holds its start and end offsets."""


class _SparseFile(io.RawIOBase):
    """A file backed by prefetched `excerpts` and an optional `stream` at offset `stream_start`."""

    def __init__(
        self,
        size: int,
        excerpts: Sequence[Mapping],
        stream: BinaryIO | None = None,
        stream_start: int = 0,
    ):
        self._size = size
        self._excerpts = excerpts
        self._place = 0
        self._stream = stream
        self._streamed = stream_start

    def seekable(self) -> bool:
        return True

    def seek(self, place: int, whence: int = io.SEEK_SET) -> int:
        place += {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
            whence
        ]
        if place < 0:
            raise OSError("a place before the start of the file")
        self._place = place
        return place

    def read(self, count: int = -1) -> bytes:
        start = self._place
        end = self._size if count < 0 else min(self._place + count, self._size)
        if end <= start:
            return b""
        self._place = end
        for excerpt in self._excerpts:
            offset = excerpt["start"]
            content = excerpt["content"]
            if offset <= start and end <= offset + len(content):
                return content[start - offset : end - offset]
        if self._stream is None or start < self._streamed:
            raise _RangeNotFetchedError(start, end)
        self._stream.read(start - self._streamed)
        self._streamed = end
        return self._stream.read(end - start)


def _run_locator(locator: Locator, size: int, excerpts: Sequence[Mapping]) -> dict:
    try:
        parts = locator(_SparseFile(size, excerpts))
    except _RangeNotFetchedError as exc:
        start, end = exc.args
        # Each fetch doubles the bytes available, so even a large index needs only a few passes.
        fetched_bytes = sum(len(excerpt["content"]) for excerpt in excerpts)
        return {"lacking": (start, min(size, max(end, start + fetched_bytes)))}

    def clamp_offset(place: int) -> int:
        return max(0, min(place, size))

    # A corrupt index may contain out-of-bounds offsets.
    return {
        "parts": [(name, *map(clamp_offset, bounds)) for name, bounds in parts.items()]
    }


def locate_parts(folder: Folder, entries: DataFrame, locator: Locator) -> DataFrame:
    """Return `start` and `end` for each `part` of the listed files, with the fetched `excerpts`.

    `locator` runs several times per file and must request the same byte ranges on every run.
    """

    def locate_batch(sizes: pa.Array, excerpts: pa.Array) -> pa.Array:
        files = zip(sizes.to_pylist(), excerpts)
        return pa.array(
            [_run_locator(locator, size, ranges.as_py()) for size, ranges in files],
            _FINDINGS,
        )

    size = F.col("size")
    start = F.col("lacking.start")
    fetched = named_struct(
        start=start, content=folder.bytes_between(start, F.col("lacking.end"))
    )
    result = F.arrow_udf(locate_batch, from_arrow_type(_FINDINGS))(
        size, "excerpts"
    ).alias("findings")
    tail = named_struct(start=F.greatest(size - EXCERPT_BYTES, F.lit(0)), end=size)
    pending = entries.withColumn("lacking", tail)
    previous_excerpts = F.array()
    passes = []
    while not passes or not pending.isEmpty():
        excerpts = F.concat(previous_excerpts, F.array(fetched)).alias("excerpts")
        files = folder.spread(pending).select("path", "name", "size", excerpts)
        passes.append(
            checkpoint(files.select("*", result).select(*files.columns, "findings.*"))
        )
        pending = passes[-1].where("lacking IS NOT NULL")
        previous_excerpts = F.col("excerpts")
    located = reduce(DataFrame.union, passes)
    return located.select("path", "name", "size", "excerpts", F.inline("parts"))


def stream_parts(
    folder: Folder, parts: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read located parts as consecutive rows, one `content` chunk per row, for `open_parts`."""
    offset = F.col("at")
    chunks = parts.repartition(folder.tasks, "name", "part").withColumn(
        "at", F.explode(F.sequence("start", "end", F.lit(chunk_bytes)))
    )
    return chunks.select(
        named_struct(
            path="path", name="name", part="part", size="size", start="start"
        ).alias("of"),
        F.when(offset == F.col("start"), F.col("excerpts")).alias("excerpts"),
        folder.bytes_between(offset, F.least(offset + chunk_bytes, "end")).alias(
            "content"
        ),
    )


def open_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str, BinaryIO]]:
    """Yield the path, part name and file object for each part from `stream_parts`, within a task.

    Byte ranges read by the locator can be reread. The part itself can be read once, sequentially.
    """
    chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
    for meta, part_chunks in groupby(chunks, lambda chunk: chunk[0].as_py()):
        _, excerpts, first_content = next(part_chunks)
        contents = chain([first_content], (content for *_, content in part_chunks))
        stream = open_chunks(content.as_buffer() for content in contents)
        yield meta["path"], meta["part"], _SparseFile(
            meta["size"], excerpts.as_py(), stream, meta["start"]
        )
