"""Split large CSV and JSON files at record boundaries so tasks can read them in parallel.

Each split is a valid standalone file: a CSV split repeats the header, and a JSON split is a
complete array. The same decoder therefore handles both small files and splits.

Whether a newline or comma ends a record depends on all preceding quotes. Chunks of a large file are
therefore scanned in parallel, each once per possible initial parser state. Chaining the small
per-chunk results then resolves the actual states, and with them the split points
(Ge et al., "Speculative distributed CSV data parsing for big data analytics", 2019).
"""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake import jvm
from civiclake.sources.files import Folder
from civiclake.storage import checkpoint

PIECE_BYTES = 8 << 20

# A file is only split if its header ends within this many bytes.
_HEAD_BYTES = 1 << 20
# Spark cannot hold a longer string in a single value.
MAX_PIECE_BYTES = 1 << 30
_PIECES_PER_TASK = 8


class Scan(NamedTuple):
    """The result of scanning a chunk from one initial parser state.

    `state` is the final state and `rise` is the net change in nesting depth. `cut` is the offset of
    the first of the least nested separators, or -1 if there are none, and `cut_rise` is that
    separator's depth relative to the start of the chunk.
    """

    state: int
    rise: int
    cut: int
    cut_rise: int


class Syntax(NamedTuple):
    """Splitting rules for a format: its header regex (`head`) and per-state chunk scanner (`scan`).

    Records begin in state 0. With `brackets`, each split must close the bracket the header opens.
    """

    head: str
    scan: Callable[[bytes], list[Scan]]
    brackets: bool


_CSV_FIELDS = r'(?:"[^"]*+"|[^",\r\n][^,\r\n]*+|,)'
_CSV_REST_OF_RECORD = re.compile(rf"{_CSV_FIELDS}*+(?=[\r\n])".encode())
_CSV_CLOSED_FIELDS = re.compile(
    rb'(?:[^"]*[,\r\n]|"[^"]*+"|[^",\r\n][^,\r\n]*+[,\r\n])*+'
)
_JSON_NESTING = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
_JSON_MARKS = bytes(byte in b'",[]{}' for byte in range(256))


def _scan_csv(stretch: bytes) -> list[Scan]:
    """Scan a CSV chunk from each state: a quote may open, in quotes, and in an unquoted field."""
    scans = []
    for prefix in (b"", b'"', b"x"):
        text = prefix + stretch
        split_offset = (
            record.end() - len(prefix)
            if (record := _CSV_REST_OF_RECORD.match(text))
            else -1
        )
        if (
            prefix
            and record
            and _CSV_CLOSED_FIELDS.fullmatch(stretch, 0, split_offset + 1)
        ):
            # The first scan also ended a record here, so both scans reach the same final state.
            state = scans[0].state
        else:
            fields_end = _CSV_CLOSED_FIELDS.match(text).end()
            state = {b"": 0, b'"': 1}.get(text[fields_end : fields_end + 1], 2)
        scans.append(Scan(state, 0, split_offset, 0))
    return scans


def _scan_json(stretch: bytes) -> list[Scan]:
    """Scan a JSON chunk from each state: outside a string, in one, and after a backslash in one."""
    scans = []
    for prefix in (b"", b'"', b'"\\'):
        text = (prefix + stretch).replace(b"\\\\", b"__").replace(b'\\"', b"__")
        offsets = np.flatnonzero(np.frombuffer(text.translate(_JSON_MARKS), bool))
        tokens = np.frombuffer(text, np.uint8)[offsets]
        outside_string = np.cumsum(tokens == ord('"')) % 2 == 0
        depth_deltas = _JSON_NESTING[tokens] * outside_string
        depths = np.cumsum(depth_deltas)
        commas = np.flatnonzero(outside_string & (tokens == ord(",")))
        split_offset = split_depth = -1
        if len(commas):
            shallowest = commas[depths[commas].argmin()]
            split_offset = offsets[shallowest] - len(prefix)
            split_depth = depths[shallowest]
        state = 0 if outside_string[-1:].all() else 1 + text.endswith(b"\\")
        scans.append(Scan(state, depth_deltas.sum(), split_offset, split_depth))
    return scans


CSV = Syntax(
    rf"\A(?:\xEF\xBB\xBF)?+[\r\n]*+{_CSV_FIELDS}++[\r\n]", _scan_csv, brackets=False
)
JSON = Syntax(r"\A\s*+[\[{]", _scan_json, brackets=True)


def _resolve_split_ranges(stretches: pa.Table) -> pa.Table:
    """Return the byte ranges of one file's splits, excluding the separators between them."""
    stretches = stretches.sort_by("start")
    state, depth, split_offsets = 0, 0, []
    for index, (start, scans) in enumerate(zip(stretches["start"], stretches["scans"])):
        scan = Scan(*scans[state].as_py())
        if index and scan.cut >= 0 and depth + scan.cut_rise == 0:
            split_offsets.append(start.as_py() + scan.cut)
        state, depth = scan.state, depth + scan.rise
    file_info = stretches.drop_columns(["start", "scans"]).take(
        [0] * (len(split_offsets) + 1)
    )
    starts = [file_info["head"][0].as_py(), *(offset + 1 for offset in split_offsets)]
    ends = [*split_offsets, file_info["size"][0].as_py()]
    return file_info.append_column("start", [starts]).append_column("end", [ends])


def piece_bytes(entries: DataFrame) -> int:
    """`PIECE_BYTES` or the session's `spark.sql.files.maxPartitionBytes`, whichever is less."""
    return min(PIECE_BYTES, jvm.get_max_partition_bytes(entries.sparkSession))


def estimate_split_tasks(folder: Folder, entries: DataFrame) -> int:
    """Return the number of tasks to read these files with, or 0 if none needs splitting."""
    max_size, total_size = entries.agg(F.max("size"), F.sum("size")).first()
    if (max_size or 0) <= piece_bytes(entries):
        return 0
    return max(folder.tasks, total_size // (piece_bytes(entries) * _PIECES_PER_TASK))


def _whole_file_ranges(entries: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    files = entries.select("path", "name", "size")
    return files.withColumns({"head": zero, "start": zero, "end": F.col("size")})


def _compute_split_ranges(
    folder: Folder, entries: DataFrame, syntax: Syntax, tasks: int
) -> DataFrame:
    """Return each split's `start` and `end`, and the length of the header to prepend (`head`)."""
    size = F.col("size")
    start = F.col("start")
    chunk_size = piece_bytes(entries)
    leading_bytes = folder.bytes_between(F.lit(0), F.least(size, F.lit(_HEAD_BYTES)))
    # ISO-8859-1 maps each byte to one character, so string lengths equal byte lengths.
    leading_text = F.decode(leading_bytes, "ISO-8859-1")
    header_length = F.when(
        size > chunk_size, F.length(F.regexp_extract(leading_text, syntax.head, 0))
    ).otherwise(0)
    files = folder.spread(entries).select(
        "path", "name", "size", header_length.cast("bigint").alias("head")
    )

    def scan_chunks(chunks: pa.Array) -> pa.Array:
        scans = [syntax.scan(chunk.as_py()) for chunk in chunks]
        return pa.array(scans, pa.list_(pa.list_(pa.int64())))

    scanned = (
        files.where("head > 0")
        .withColumn("start", F.explode(F.sequence("head", size, F.lit(chunk_size))))
        .repartition(tasks, "name", "start")
        .withColumn(
            "content", folder.bytes_between(start, F.least(start + chunk_size, size))
        )
        .withColumn(
            "scans", F.arrow_udf(scan_chunks, "array<array<bigint>>")("content")
        )
        .drop("content")
    )
    unsplit = _whole_file_ranges(files.where("head = 0"))
    return unsplit.union(
        scanned.groupBy("name").applyInArrow(
            _resolve_split_ranges, unsplit.schema.toNullable()
        )
    )


def split_text_files(folder: Folder, entries: DataFrame, syntax: Syntax) -> DataFrame:
    """Return the `path`, `start` and `content` of each split. Splitting reads a file twice.

    Splits are about `piece_bytes` long and always end at a record boundary. `is_part` is false when
    a split covers its whole file. The content is null if a single record or an unterminated quote
    spans more than a gigabyte.
    """
    if tasks := estimate_split_tasks(folder, entries):
        split_ranges = checkpoint(_compute_split_ranges(folder, entries, syntax, tasks))
        sort_keys = "path", "start"
        ranges = split_ranges.repartitionByRange(
            tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        ranges = folder.spread(_whole_file_ranges(entries))
    header_length, start, end, size = map(F.col, ("head", "start", "end", "size"))
    parts = [F.col("opening"), folder.bytes_between(start, end)]
    if syntax.brackets:
        closing_bracket = F.translate(
            F.substring("opening", -1, 1).cast("string"), "[{", "]}"
        )
        parts.append(F.when(end < size, closing_bracket).otherwise("").cast("binary"))
    return ranges.withColumn(
        "opening", folder.bytes_between(F.lit(0), header_length)
    ).select(
        "path",
        "start",
        (header_length + end - start < size).alias("is_part"),
        F.when(end - start <= MAX_PIECE_BYTES, F.concat(*parts)).alias("content"),
    )
