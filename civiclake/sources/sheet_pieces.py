"""Split large workbooks at row boundaries so tasks can parse them in parallel.

A ZIP entry can only be decompressed sequentially, but that is a small share of the work. One task
streams the sheet and another streams its shared string table, each splitting its input into XML
documents of bounded size without parsing it. Other sheets and images are not read.

The splits are repartitioned across all tasks. Each sheet split then lists the distinct shared
strings it references, and a join resolves them. No task holds the entire string table, and a value
repeated throughout a column is looked up only once per split.
"""

import html
import io
import re
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.functions.expressions import named_struct
from civiclake.sources import xlsx
from civiclake.sources.excerpts import locate_parts, open_parts, stream_parts
from civiclake.sources.files import CHUNK_BYTES, Folder
from civiclake.sources.pieces import MAX_PIECE_BYTES, piece_bytes
from civiclake.storage import checkpoint

_STRING_LIST_TYPE = pa.list_(pa.string())
_SPLIT_METADATA_FIELDS = {
    "path": pa.string(),
    "piece": pa.int32(),
    "before": pa.int64(),
    "damage": pa.string(),
}
_SPLIT_SCHEMA = pa.schema(
    _SPLIT_METADATA_FIELDS
    | {
        "tag": pa.string(),
        "xml": pa.binary(),
        "date_styles": _STRING_LIST_TYPE,
        "from_1904": pa.bool_(),
    }
)
_ROW_TYPE = pa.struct(
    {"sheet_row": pa.int32(), "cells": _STRING_LIST_TYPE, "slots": pa.list_(pa.int32())}
)
_PARSED_SPLIT_SCHEMA = pa.schema(
    _SPLIT_METADATA_FIELDS
    | {
        "strings": _STRING_LIST_TYPE,
        "rows": pa.list_(_ROW_TYPE),
        "wanted": pa.list_(pa.int64()),
    }
)

# Comments, CDATA and processing instructions: the only places where "<" does not start a tag.
_NOT_MARKUP = re.compile(
    rb"(?s)<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z)|\?.*?(?:\?>|\Z))"
)
_ATTRIBUTE = rb"""\s+[^\s=<>]+\s*=\s*(?:"[^"<]*"|'[^'<]*')"""
# Matches a start tag from after its name through the value of its `r` attribute, if present.
_ROW_NUMBER_ATTRIBUTE = (
    rb"""(?=[\s/>])(?:(?:%b)*?\s+r\s*=\s*["']([^"'<]*))?""" % _ATTRIBUTE
)
_TAG_PREFIX = re.compile(rb"<(?:[^\s<>/:]+:)?")


def _mask_non_markup(xml: bytes) -> bytes:
    """Replace comments, CDATA and processing instructions with spaces, preserving byte offsets."""
    return _NOT_MARKUP.sub(lambda match: b" " * len(match[0]), xml)


def _closing_tags(header: bytes) -> list[bytes]:
    """Return end tags for the elements still open after `header`, innermost first."""
    parser, open_tags = expat.ParserCreate(), []
    parser.StartElementHandler = lambda name, _: open_tags.append(name)
    parser.EndElementHandler = lambda _: open_tags.pop()
    parser.Parse(header)
    return [f"</{name}>".encode() for name in reversed(open_tags)]


def _find_start_tags(markup: bytes, tag: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and `r` attribute of each `tag` element, ignoring namespace prefixes."""
    # Starting the pattern with the name instead of "<" lets the regex search skip all other tags.
    for match in re.finditer(
        rb"%b(?<=[<:]%b)%b" % (tag, tag, _ROW_NUMBER_ATTRIBUTE), markup
    ):
        start = markup.rfind(b"<", 0, match.start())
        if _TAG_PREFIX.fullmatch(markup, start, match.start()):
            yield start, match[1]


def split_xml(xml: BinaryIO, tag: str, split_size: int) -> Iterator[tuple[int, bytes]]:
    """Split a sequence of `tag` elements into standalone documents of about `split_size` bytes.

    Each document is yielded with the number of the element preceding it. Elements are numbered from
    1 unless their `r` attribute overrides this. UTF-16 documents are not split.
    """
    header, buffer, previous_number = b"", b"", 0
    while chunk := xml.read(max(split_size, len(buffer))):
        buffer += chunk
        if len(header) + len(buffer) > MAX_PIECE_BYTES:
            raise ValueError(f"one {tag} element is too long")
        markup = _mask_non_markup(buffer)
        if not header:
            start, _ = next(_find_start_tags(markup, tag.encode()), (None, None))
            if not start:
                continue
            header = buffer[:start]
            buffer = buffer[start:]
            markup = markup[start:]
            if not (end_tags := _closing_tags(header)):
                raise ValueError(
                    f"a {tag} element stands after the end of its document"
                )
        start_tags = list(
            _find_start_tags(markup.partition(end_tags[0][:-1])[0], tag.encode())
        )
        if len(start_tags) > 1:
            split_offset, _ = start_tags.pop()
            yield previous_number, b"".join([header, buffer[:split_offset], *end_tags])
            buffer = buffer[split_offset:]
            for _, number in start_tags:
                previous_number = (
                    int(html.unescape(number.decode()))
                    if number
                    else previous_number + 1
                )
    yield previous_number, header + buffer


def _split_sheet_part(sheet: xlsx.Sheet, tag: str, split_size: int) -> Iterator[dict]:
    date_settings = {
        "date_styles": sorted(sheet.date_styles),
        "from_1904": sheet.from_1904,
    }
    # Different tasks split the two parts, so rows use even IDs and shared strings use odd IDs.
    part, split_ids = (
        (sheet.part, count(0, 2)) if tag == "row" else (sheet.strings_part, count(1, 2))
    )
    for split_id, (previous_number, xml) in zip(
        split_ids, split_xml(sheet.archive.open(part), tag, split_size)
    ):
        yield {
            "piece": split_id,
            "tag": tag,
            "before": previous_number,
            "xml": xml,
            **date_settings,
        }


def locate_workbook_parts(
    folder: Folder, entries: DataFrame, sheet: str | int = 0
) -> DataFrame:
    """Find the byte ranges of a sheet's rows and shared strings in each listed workbook."""

    def locate(file: BinaryIO) -> dict[str, tuple[int, int]]:
        try:
            worksheet = xlsx.Sheet(file, sheet)
            string_bounds = (
                {"si": worksheet.bounds_of(worksheet.strings_part)}
                if worksheet.strings_part
                else {}
            )
            return {"row": worksheet.bounds_of(worksheet.part), **string_bounds}
        except xlsx.CORRUPT_FILE_ERRORS:
            # The task that splits the rows will hit the same error and report it.
            return {"row": (0, 0)}

    return locate_parts(folder, entries, locate)


def split_workbooks(
    folder: Folder, entries: DataFrame, sheet: str | int = 0
) -> DataFrame:
    """Return the `xml` splits of each listed workbook, reporting any failure in `damage`."""
    split_size = piece_bytes(entries)

    def split_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, tag, file in open_parts(batches):
            try:
                for split in _split_sheet_part(
                    xlsx.Sheet(file, sheet), tag, split_size
                ):
                    yield pa.RecordBatch.from_pylist(
                        [dict(split, path=path)], _SPLIT_SCHEMA
                    )
            except xlsx.CORRUPT_FILE_ERRORS as error:
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, "damage": ascii(error)}], _SPLIT_SCHEMA
                )

    chunks = stream_parts(
        folder,
        locate_workbook_parts(folder, entries, sheet),
        min(split_size, CHUNK_BYTES),
    )
    return chunks.mapInArrow(split_parts, from_arrow_schema(_SPLIT_SCHEMA))


def _parse_split(split: dict) -> dict:
    """Parse a split into `strings`, or `rows` whose `slots` are 1-based indices into `wanted`."""
    xml, string_slots = io.BytesIO(split["xml"]), {}
    if split["tag"] == "si":
        return {"strings": list(xlsx.parse_shared_strings(xml))}

    def assign_slot(string_index: int) -> int:
        return string_slots.setdefault(string_index, len(string_slots) + 1)

    date_settings = set(split["date_styles"]), split["from_1904"]
    rows = [
        {
            "sheet_row": row_number,
            "cells": [None if isinstance(cell, int) else cell for cell in cells],
            "slots": [cell if isinstance(cell, int) else None for cell in cells],
        }
        for row_number, cells in xlsx.parse_rows(
            xml, assign_slot, *date_settings, split["before"]
        )
    ]
    return {"rows": rows, "wanted": list(string_slots)}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            (split,) = batch[i : i + 1].to_pylist()
            try:
                content = {} if split["damage"] else _parse_split(split)
                yield pa.RecordBatch.from_pylist(
                    [split | content], _PARSED_SPLIT_SCHEMA
                )
            except xlsx.CORRUPT_FILE_ERRORS as error:
                yield pa.RecordBatch.from_pylist(
                    [dict(split, damage=ascii(error))], _PARSED_SPLIT_SCHEMA
                )


def _with_shared_strings(parsed: DataFrame) -> DataFrame:
    """Join each split's referenced strings as `shared`, with null for any missing string."""
    strings = parsed.select(
        "path", "before", F.posexplode("strings").alias("place", "text")
    )
    string_lookup = strings.select(
        "path", (F.col("before") + F.col("place")).alias("number"), "text"
    )
    resolved_strings = (
        parsed.select("path", "piece", F.posexplode("wanted").alias("slot", "number"))
        .join(string_lookup.hint("merge"), ["path", "number"], "left")
        .groupBy("path", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "text"))).text.alias("shared")
        )
    )
    splits = parsed.select("path", "piece", "damage", "rows")
    return splits.join(resolved_strings.hint("merge"), ["path", "piece"], "left")


def unpack_in_splits(
    folder: Folder, entries: DataFrame, tasks: int, sheet: str | int = 0
) -> DataFrame:
    """Return the output of `unpack_workbooks` using `tasks` tasks, with a trailer row per split."""
    splits = split_workbooks(folder, entries, sheet).repartition(tasks, "path", "piece")
    parsed = checkpoint(
        splits.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SPLIT_SCHEMA))
    )

    def resolve_cell(inline_value: Column, slot: Column) -> Column:
        shared_value = F.get("shared", slot - 1)
        return F.coalesce(inline_value, F.when(shared_value != "", shared_value))

    def resolve_row(row: Column) -> Column:
        return named_struct(
            sheet_row=row.sheet_row,
            cells=F.zip_with(row.cells, row.slots, resolve_cell),
        )

    rows = F.filter(
        F.transform("rows", resolve_row), lambda row: F.exists(row.cells, F.isnotnull)
    )
    lookup_error = F.when(
        F.exists("shared", F.isnull), "a cell refers to a string that is not there"
    )
    rows_with_trailer = F.array_append(F.coalesce(rows, F.array()), None).alias("rows")
    return (
        _with_shared_strings(parsed)
        .select(
            "path",
            F.coalesce("damage", lookup_error).alias("damage"),
            rows_with_trailer,
        )
        .select("path", F.inline_outer("rows"), "damage")
    )
