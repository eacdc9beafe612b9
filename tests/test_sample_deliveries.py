"""Cross-check imports of the sample files against simpler, independent parsers."""

import html
import io
import re
import zipfile

import pandas as pd

from civiclake import presets, schemas
from civiclake.functions.text import normalize_column_name
from civiclake.plans import imports
from tests.support import sort_rows, read_input, collect_sorted


def read_delivered_files(data_dir: str, *extensions: str) -> dict[str, bytes]:
    files = (
        (row["path"], row["content"]) for row in read_input(data_dir, "landed_files")
    )
    return {
        path: content for path, content in files if path.lower().endswith(extensions)
    }


def parse_sheet_with_regex(content: bytes) -> dict[int, dict[str, str]]:
    """Return the first sheet's cell text by row and column. Assumes the samples' simple layout."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_path = re.search(
        r'"rId1"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    cells = re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    )
    for column, row_number, attributes, xml in cells:
        text = re.sub("<[^>]*>", "", xml)
        if 't="s"' in attributes:
            text = re.sub("<[^>]*>", "", shared_strings[int(text)])
        elif 's="1"' in attributes:
            text = str(pd.to_datetime(int(text), unit="D", origin="1899-12-30"))
        if text:
            rows.setdefault(int(row_number), {})[column] = html.unescape(text)
    return rows


def test_workbook_rows_match_reference_parser(spark, sample_dir):
    expected = []
    for path, content in read_delivered_files(sample_dir, ".xlsx").items():
        rows = (
            parse_sheet_with_regex(content)
            if zipfile.is_zipfile(io.BytesIO(content))
            else {}
        )
        headers = rows.pop(1, {})
        columns = {
            normalize_column_name(text): column for column, text in headers.items()
        }
        if len(columns) == len(headers) and set(columns) >= set(
            schemas.REQUIRED_REGISTRY_FIELDS
        ):
            for row_number, cells in rows.items():
                raw_values = (
                    cells.get(columns.get(field)) for field in schemas.REGISTRY_FIELDS
                )
                values = (
                    None if value in presets.NULL_TOKENS else value
                    for value in raw_values
                )
                expected.append((path, row_number, *values))
    assert expected and collect_sorted(
        imports.scan_workbooks(spark, sample_dir)
    ) == sort_rows(expected)


def test_procedure_records_match_pandas(spark, sample_dir):
    expected = []
    for path, content in read_delivered_files(sample_dir, ".csv", ".parquet").items():
        try:
            if path.lower().endswith(".csv"):
                pandas_df = pd.read_csv(
                    io.BytesIO(content),
                    dtype=str,
                    index_col=False,
                    usecols=lambda name: name in schemas.PROCEDURE_FIELDS,
                    keep_default_na=False,
                    na_values=presets.NULL_TOKENS,
                )
            else:
                pandas_df = pd.read_parquet(io.BytesIO(content))
        except ValueError:
            continue
        if "procedure_id" in pandas_df:
            for record in pandas_df.reindex(
                columns=schemas.PROCEDURE_FIELDS
            ).to_numpy():
                expected.append(
                    (path, *(None if pd.isna(value) else value for value in record))
                )
    imported_df = imports.import_procedure_files(spark, sample_dir)
    assert expected and collect_sorted(imported_df) == sort_rows(expected)
