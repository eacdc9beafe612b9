"""Parse XLSX worksheet cells as strings. Spark has no reader for this zipped XML format."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers.expat import ExpatError

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ExpatError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_ROWS = 1_048_576
# Maximum size of a ZIP local file header: fixed fields, file name and extra fields.
_MAX_PART_HEADER_BYTES = 30 + 2 * 0xFFFF


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in rels
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_elements(xml: BinaryIO, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag, clearing each after use to limit memory usage."""
    with xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_string_item(item: Element) -> str:
    """Concatenate a string item's rich text runs and unescape its control characters."""
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return re.sub("_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), text)


def _date_styles(archive: zipfile.ZipFile, part: str) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in _iter_elements(archive.open(part), "numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_].', "", custom_format.attrib["formatCode"]
        )
        if re.search("[dmyhs]", placeholders, re.IGNORECASE):
            format_ids.add(int(custom_format.attrib["numFmtId"]))
    return {
        str(index)
        for styles in _iter_elements(archive.open(part), "cellXfs")
        for index, style in enumerate(styles)
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _column_number(address: str) -> int:
    letters = re.match("[A-Z]{0,3}", address)[0]
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


class Sheet:
    """A worksheet in an XLSX workbook, selected by name or zero-based index.

    `part` is the archive path of its rows, and `strings_part` that of the shared strings, if any.
    """

    def __init__(self, content: bytes | BinaryIO, name_or_index: str | int = 0):
        file = io.BytesIO(content) if isinstance(content, bytes) else content
        self.archive = archive = zipfile.ZipFile(file)
        has_root_rels = "_rels/.rels" in archive.namelist()
        main_part = (
            _related_parts(archive, "")["officeDocument"]
            if has_root_rels
            else "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(archive.read(main_part))
        parts = _related_parts(archive, main_part)
        sheets = enumerate(workbook.findall("{*}sheets/{*}sheet"))
        sheet = next(
            (elem for i, elem in sheets if name_or_index in (i, elem.get("name"))), None
        )
        if sheet is None:
            raise LookupError(f"there is no sheet {name_or_index}")
        (self.part,) = (
            parts[rel_id] for key, rel_id in sheet.items() if key.endswith("}id")
        )
        self.strings_part = parts.get("sharedStrings")
        self.date_styles = (
            _date_styles(archive, parts["styles"]) if "styles" in parts else set()
        )
        self.from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in workbook
        )

    def bounds_of(self, part: str) -> tuple[int, int]:
        """Return the start and end offsets of a byte range that covers a compressed part."""
        entry = self.archive.getinfo(part)
        start = entry.header_offset
        return start, start + _MAX_PART_HEADER_BYTES + entry.compress_size

    def rows(self) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cells of each non-empty row; empty cells are None."""
        strings = (
            parse_shared_strings(self.archive.open(self.strings_part))
            if self.strings_part
            else ()
        )
        lookup_string = dict(enumerate(strings)).__getitem__
        return parse_rows(
            self.archive.open(self.part),
            lookup_string,
            self.date_styles,
            self.from_1904,
        )


def parse_shared_strings(xml: BinaryIO) -> Iterator[str]:
    """Iterate over the entries of a shared string table in order."""
    return map(_parse_string_item, _iter_elements(xml, "si"))


def parse_rows(
    xml: BinaryIO,
    lookup_string: Callable[[int], str | int],
    date_styles: Collection[str],
    from_1904: bool,
    row_number: int = 0,
) -> Iterator[tuple[int, list[str | int | None]]]:
    """Yield the non-empty rows of a sheet, or of a split that starts after `row_number`.

    Shared string cells are resolved by calling `lookup_string` with the string's index.
    """

    def parse_cell(cell: Element) -> str | int | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_string_item, cell.findall("{*}is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return lookup_string(int(raw_value))
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S")
        if cell_type != "n":
            return raw_value
        number = int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)
        if cell.get("s", "0") in date_styles and 0 <= number < 2_957_004:
            # Excel serial dates incorrectly treat 1900 as a leap year.
            epoch = (
                datetime(1904, 1, 1)
                if from_1904
                else datetime(1899, 12, 30 + (number < 60))
            )
            return (epoch + timedelta(seconds=round(number * 86400))).isoformat(" ")
        return str(int(number) if number == int(number) else number)

    for row in _iter_elements(xml, "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise ValueError(f"row {row_number} is outside the sheet")
        values, column = {}, 0
        for cell in row.findall("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if value := parse_cell(cell):
                values[column] = value
        if values:
            yield row_number, [
                values.get(column) for column in range(1, max(values) + 1)
            ]
