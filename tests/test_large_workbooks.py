"""Tests that reading workbooks in splits matches reading them whole in a single task.

All workbooks are synthetic, and many are deliberately corrupted. Tiny splits simulate large files.
"""

import io
import random
import re
import zipfile
from datetime import datetime
from xml.etree import ElementTree

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from civiclake.plans import imports
from civiclake.sources import excerpts, xlsx
from civiclake.sources.files import Folder
from civiclake.sources.sheet_pieces import (
    split_xml,
    locate_workbook_parts,
    split_workbooks,
)
from civiclake.sources.tables import read_table
from civiclake.sources.workbooks import read_sheet_rows
from tests.support import get_physical_plan, read_input, collect_sorted
from tests.workbook_files import make_text_rows, make_workbook

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

FRAGMENTS = [
    "<{p}row/>",
    "<{p}row\n><{p}c r='A1'>è</{p}c></{p}row>",
    "<{p}row spans='1:2' r = '7'>a</{p}row>",
    '<{p}row note="> r=\'3\'" r="&#52;0"/>',
    '<{p}row ref="5"><![CDATA[</{p}row><{p}row r="9"><!--]]></{p}row>',
    "<!-- <{p}row r='2'/> </{p}data> -->",
    "<?keep <{p}row/>?>",
    "<{p}rows/>",
    "<x:row>a:row r='</x:row>",
]


def numbered_rows(xml: bytes, row_num: int = 0) -> list[tuple]:
    rows = ElementTree.fromstring(xml).findall("{*}data/{*}row")
    return [
        (row_num := int(row.get("r", row_num + 1)), "".join(row.itertext()))
        for row in rows
    ]


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20),
    st.sampled_from(["", "x:"]),
    st.sampled_from(["utf-8", "iso-8859-1", "utf-16"]),
    st.integers(1, 200),
)
def test_split_xml_preserves_rows_and_row_numbers(
    fragments, prefix, encoding, split_size
):
    body = f"<!--<row>--><{{p}}data>{''.join(fragments)}</{{p}}data ><after><row/><row/></after>"
    template = (
        f"<?xml version='1.0' encoding='{encoding}'?><top xmlns:x='urn:x'>{body}</top>"
    )
    xml = template.format(p=prefix).encode(encoding)
    splits = split_xml(io.BytesIO(xml), "row", split_size)
    assert [
        row for offset, split in splits for row in numbered_rows(split, offset)
    ] == numbered_rows(xml)


def random_workbook(rng: random.Random) -> bytes:
    items = [
        "<si><t>text {}</t></si>",
        "<si><r><t>è</t></r><r><t>{}</t></r></si>",
        "<si/>",
    ]
    cells = [
        '<c t="s"><v>{}</v></c>',
        '<c t="s"><v>0</v></c>',
        '<c t="inlineStr"><is><t>&lt;row&gt; {}</t></is></c>',
        '<c s="1"><v>4{}.5</v></c>',
        "<c><v>{}</v></c>",
        "<c/>",
    ]

    def random_row(index: int) -> str:
        row_cells = rng.choices(cells, k=rng.randrange(5))
        row_ref = rng.choice(["", f' r="{3 * index + 1}"'])
        return f"<row{row_ref}>{''.join(cell.format(rng.randrange(60)) for cell in row_cells)}</row>"

    rows = [random_row(i) for i in range(rng.choice([0, 1, 80]))]
    bad_rows = [
        "<row>",
        '<row r="x"/>',
        *(f"<row>{cells[0].format(i)}</row>" for i in (60, -1)),
    ]
    rows.insert(rng.randrange(80), rng.choice([*bad_rows, *[""] * 8]))
    shared_strings = "".join(rng.choice(items).format(i) for i in range(60))
    content = make_workbook(
        "".join(rows), shared_strings, rng.choice(["", '<workbookPr date1904="1"/>'])
    )
    pos = rng.randrange(len(content))
    return rng.choice(
        [*[content] * 6, content[:pos], content[:pos] + b"?" + content[pos + 1 :]]
    )


def non_null_cells(rows) -> list[tuple]:
    return sorted(
        (i, [cell for cell in enumerate(cells) if cell[1] is not None])
        for i, cells in rows
    )


def read_unsplit(content: bytes) -> list[tuple] | None:
    try:
        return non_null_cells(xlsx.Sheet(content).rows())
    except xlsx.CORRUPT_FILE_ERRORS:
        return None


@pytest.mark.parametrize("excerpt_bytes", [30, excerpts.EXCERPT_BYTES])
def test_split_and_unsplit_reads_agree_on_cells_and_rejections(
    spark, settings, monkeypatch, tmp_path, excerpt_bytes
):
    monkeypatch.setattr(excerpts, "EXCERPT_BYTES", excerpt_bytes)
    rng = random.Random(0)
    files = {f"{i}.xlsx": random_workbook(rng) for i in range(80)} | {"empty.xlsx": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    settings({MAX_PARTITION_BYTES_KEY: "400"})
    folder = Folder(spark, tmp_path)
    rows = read_sheet_rows(folder, folder.listing).collect()

    def get_split_result(name: str) -> list[tuple] | None:
        file_rows = [row for row in rows if row.path == name]
        cells = non_null_cells(
            (row.sheet_row, row.cells) for row in file_rows if row.sheet_row
        )
        return None if any(row.damage for row in file_rows) else cells

    expected = {name: read_unsplit(content) for name, content in files.items()}
    assert {
        row.path: get_split_result(row.path) for row in rows if not row.sheet_row
    } == expected
    assert None in expected.values() and [] in expected.values()
    assert sum(len(sheet_rows or ()) > 40 for sheet_rows in expected.values()) > 5


def test_sheet_splits_are_bounded_and_joined_by_block(spark, settings, tmp_path):
    rows = "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in range(3000))
    shared_strings = "".join(f"<si><t>name {i}</t></si>" for i in range(3000))
    (path := tmp_path / "one.xlsx").write_bytes(make_workbook(rows, shared_strings))
    settings(
        {MAX_PARTITION_BYTES_KEY: "4000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    folder = Folder(spark, path)
    sizes = [
        len(split.xml) for split in split_workbooks(folder, folder.listing).collect()
    ]
    assert len(sizes) > 40 and max(sizes) < 4400
    df = read_table(spark, path)
    assert re.search(r"hashpartitioning\(path#\d+, block#", get_physical_plan(df))
    assert set(collect_sorted(df)) == {(f"name {i}",) for i in range(1, 3000)}


def test_images_between_workbook_parts_are_not_read(spark, tmp_path):
    rows = make_text_rows(["name"]) + '<row><c t="s"><v>0</v></c></row>'
    source_zip = zipfile.ZipFile(
        io.BytesIO(make_workbook(rows, "<si><t>shared</t></si>"))
    )
    with zipfile.ZipFile(path := tmp_path / "album.xlsx", "w") as target_zip:
        for i, name in enumerate(source_zip.namelist()):
            target_zip.writestr(name, source_zip.read(name), zipfile.ZIP_DEFLATED)
            target_zip.writestr(f"xl/media/{i}.png", bytes(8 << 20))
        # Add enough entries that the ZIP central directory exceeds the first byte range fetched.
        for i in range(2000):
            target_zip.writestr(f"xl/drawings/{i}.xml", "")
    folder = Folder(spark, path)
    parts = locate_workbook_parts(folder, folder.listing).collect()
    fetched_bytes = sum(len(excerpt.content) for excerpt in parts[0].excerpts)
    assert sorted(part.part for part in parts) == ["row", "si"]
    assert (
        fetched_bytes + sum(part.end - part.start for part in parts)
        < path.stat().st_size / 10
    )
    assert collect_sorted(read_table(spark, path)) == [("shared",)]


def test_reads_workbook_larger_than_max_binary_value_size(spark, tmp_path):
    source_zip = zipfile.ZipFile(
        io.BytesIO(make_workbook(make_text_rows(["code"], ["007"])))
    )
    with open(path := tmp_path / "sparse.xlsx", "wb") as file:
        file.seek(2**32)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as target_zip:
            for name in source_zip.namelist():
                target_zip.writestr(name, source_zip.read(name))
    assert collect_sorted(read_table(spark, path)) == [("007",)]


@pytest.mark.parametrize(
    "job",
    [imports.scan_workbooks, imports.workbook_schema_check, imports.normalize_headers],
)
def test_splitting_sample_workbooks_preserves_output(
    spark, settings, sample_dir, tmp_path, job
):
    for file in read_input(sample_dir, "landed_files"):
        (tmp_path / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["path"]).write_bytes(file["content"])
    expected = collect_sorted(job(spark, sample_dir))
    settings({MAX_PARTITION_BYTES_KEY: "2000"})
    assert (
        expected
        and collect_sorted(job(spark, sample_dir, landing_dir=str(tmp_path)))
        == expected
    )


def test_selects_sheet_by_name_or_index(spark, tmp_path):
    (path := tmp_path / "two.xlsx").write_bytes(
        make_workbook(make_text_rows(["first"], ["x"]))
    )
    assert read_table(spark, path, sheet="Notes").columns == ["not this one"]
    assert read_table(spark, path, sheet=1).columns == ["not this one"]
    with pytest.raises(ValueError, match="there is no sheet Other"):
        read_table(spark, path, sheet="Other")
    with pytest.raises(ValueError, match="not sep"):
        read_table(spark, path, sep=";")


def test_casts_cells_to_explicit_or_inferred_schema(spark, tmp_path):
    rows = make_text_rows(
        ["N. `civico`", "cap", "fee", "open", "since", "long", "none"],
        ["7", "00100", "1", "True", "2024-01-01 06:00:00", "12345678901234567891"],
        ["NA", "20100", "0.25", "false", None, "1"],
    )
    (path := tmp_path / "typed.xlsx").write_bytes(make_workbook(rows))
    assert set(
        read_table(spark, path, null_tokens=["NA"], inferSchema=True).collect()
    ) == {
        (7, "00100", 1.0, True, datetime(2024, 1, 1, 6), "12345678901234567891", None),
        (None, "20100", 0.25, False, None, "1", None),
    }
    typed_df = read_table(spark, path, "fee double, cap int, absent date")
    assert set(typed_df.collect()) == {(1.0, 100, None), (0.25, 20100, None)}
    with pytest.raises(
        SparkRuntimeException, match="Column fee is not of type int: 0.25"
    ):
        read_table(spark, path, "fee int").collect()
