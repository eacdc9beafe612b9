"""Tests for workbook parsing, schema validation and ingestion."""

import json
from datetime import datetime

import pytest

from civiclake import presets, schemas
from civiclake.operators.quality import MaxNullShare, UniqueKey, run_checks
from civiclake.operators.registry.cleaning import standardize_registry
from civiclake.plans import imports, registry
from civiclake.sources.tables import read_table
from civiclake.sources.xlsx import Sheet
from tests.support import read_input, collect_sorted, write_inputs
from tests.workbook_files import make_text_rows, make_workbook

HEADERS = [
    "Codice IPA",
    "DENOMINAZIONE_ENTE",
    " Tipologìa",
    "Codice comune (ISTAT)",
    "Sito-istituzionale",
]
NOON = datetime(2026, 3, 1, 12)


def make_archive_rows(files: dict[str, bytes]) -> list[tuple]:
    return [(path, "registry", NOON, content) for path, content in files.items()]


def test_parses_all_cell_types_as_strings():
    shared_strings = "<si><r><t> a</t></r><r><t>b_x000D_</t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    cells = {
        '<c t="s"><v>0</v></c>': " ab\r",
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><t>007</t></is></c>': "007",
        '<c t="str"><f>A1</f><v>1.0</v></c>': "1.0",
        "<c><v>58091.0</v></c>": "58091",
        "<c><v>1.5E+3</v></c>": "1500",
        "<c><v>12345678901234567891</v></c>": "12345678901234567891",
        "<c><v>0.25</v></c>": "0.25",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c s="1"><v>45292</v></c>': "2024-01-01 00:00:00",
        '<c s="2"><v>45292.75</v></c>': "2024-01-01 18:00:00",
        '<c t="d"><v>2024-01-01T06:00:00Z</v></c>': "2024-01-01 06:00:00",
        '<c s="3"><v>30</v></c>': "30",
    }
    content = make_workbook(f"<row>{''.join(cells)}</row>", shared_strings)
    assert list(Sheet(content).rows()) == [(1, list(cells.values()))]


def test_sparse_sheet_preserves_row_and_column_positions():
    rows_xml = (
        '<row r="2"><c r="A2"/></row><row r="5"><c r="AB5" s="1"><v>1</v></c></row>'
    )
    content = make_workbook(rows_xml, settings='<workbookPr date1904="1"/>')
    assert list(Sheet(content).rows()) == [(5, [None] * 27 + ["1904-01-02 00:00:00"])]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory, spark) -> str:
    # Synthetic landed files, several of them deliberately malformed.
    data_row = ["c_1", " Comune di Prova ", "N/A", "1272", None]
    valid_rows_xml = make_text_rows(
        [*HEADERS, None, "Note", None, "Città"],
        data_row,
        [None],
        [*data_row, "stray", "x"],
    )
    files = {
        "a/good one.XLSX": make_workbook(valid_rows_xml),
        "clash.xlsx": make_workbook(
            make_text_rows([*HEADERS[1:], "cap", "CAP"], data_row)
        ),
        "incomplete.xlsx": make_workbook(make_text_rows(HEADERS[2:], data_row)),
        "bare.xlsx": make_workbook(make_text_rows(HEADERS)),
        "cut.xlsx": make_workbook(valid_rows_xml)[:300],
        "rotten.xlsx": make_workbook(
            valid_rows_xml + '<row><c t="s"><v>99</v></c></row>'
        ),
        "empty.xlsx": b"",
        "page.html": b"<html>",
    }
    manifests = [
        (1, "registry", "a/good one.XLSX", NOON, json.dumps({"retrieved_at": "older"})),
        (
            2,
            "registry",
            "a/good one.XLSX",
            NOON,
            json.dumps({"retrieved_at": " newer "}),
        ),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("deliveries"),
        landed_files=make_archive_rows(files),
        download_manifests=manifests,
        source_catalogue=[
            {"source_id": "registry", "official_url": "https://registry.example"}
        ],
    )


def test_schema_check_reports_status_per_workbook(spark, deliveries):
    assert collect_sorted(imports.workbook_schema_check(spark, deliveries)) == [
        ("a/good one.XLSX", "ok", 2, [], ["citta", "note"]),
        ("bare.xlsx", "no_rows", 0, [], []),
        ("clash.xlsx", "header_clash", 1, ["codice_ipa"], []),
        ("cut.xlsx", "unreadable", None, None, None),
        ("empty.xlsx", "unreadable", None, None, None),
        (
            "incomplete.xlsx",
            "missing_columns",
            1,
            ["codice_ipa", "denominazione_ente"],
            [],
        ),
        ("rotten.xlsx", "unreadable", None, None, None),
    ]


def test_headers_are_mapped_to_normalized_and_standard_names(spark, deliveries):
    headers = collect_sorted(imports.normalize_headers(spark, deliveries))
    assert len(headers) == 7 + 6 + 3 + 5
    assert (
        "a/good one.XLSX",
        3,
        " Tipologìa",
        "tipologia",
        "authority_type_original",
    ) in headers
    assert ("a/good one.XLSX", 9, "Città", "citta", "citta") in headers


def test_ingestion_adds_provenance_and_quarantines_invalid_workbooks(
    spark, deliveries, tmp_path
):
    authorities_df = imports.ingest_registry_workbooks(spark, deliveries, tmp_path)
    columns = (
        "sheet_row",
        "authority_type",
        "municipality_code",
        "source_url",
        "retrieved_at",
    )
    assert collect_sorted(authorities_df, *columns) == [
        (sheet_row, None, "001272", "https://registry.example", "newer")
        for sheet_row in (2, 4)
    ]
    assert read_table(spark, tmp_path / "clean/workbook_authorities.csv").count() == 2
    quarantined_df = read_table(spark, tmp_path / "quarantine/workbooks.parquet")
    assert dict(collect_sorted(quarantined_df, "path", "reason")) == {
        "bare.xlsx": "no_rows",
        "clash.xlsx": "header_clash",
        "incomplete.xlsx": "missing_columns",
        **dict.fromkeys(["cut.xlsx", "empty.xlsx", "rotten.xlsx"], "unreadable"),
    }


def test_registry_round_trips_through_workbooks(spark, tiny_dir, tmp_path):
    entries = read_input(tiny_dir, "registry_entries")
    files = {}
    for part, fields in enumerate(
        [schemas.REGISTRY_FIELDS, schemas.REGISTRY_FIELDS[::-1]]
    ):
        rows = ([entry[field] for field in fields] for entry in entries[part::2])
        files[f"{part}.xlsx"] = make_workbook(
            make_text_rows(map(str.upper, fields), *rows)
        )
    data_dir = write_inputs(
        tmp_path,
        landed_files=make_archive_rows(files),
        download_manifests=[],
        source_catalogue=[],
    )

    raw_df = spark.read.parquet(f"{tiny_dir}/registry_entries.parquet")
    expected = collect_sorted(
        raw_df.replace(list(presets.NULL_TOKENS), None), *schemas.REGISTRY_FIELDS
    )
    assert (
        collect_sorted(
            imports.scan_workbooks(spark, data_dir), *schemas.REGISTRY_FIELDS
        )
        == expected
    )
    ids = collect_sorted(
        imports.ingest_registry_workbooks(spark, data_dir), "authority_id"
    )
    assert ids == collect_sorted(
        registry.stable_authority_ids(spark, tiny_dir), "authority_id"
    )


def test_scanned_row_counts_match_schema_check(spark, sample_dir):
    valid_df = imports.workbook_schema_check(spark, sample_dir).where("verdict = 'ok'")
    row_counts = collect_sorted(
        imports.scan_workbooks(spark, sample_dir).groupBy("path").count()
    )
    assert row_counts and row_counts == collect_sorted(valid_df, "path", "row_count")


def test_workbook_can_be_standardized_and_validated_directly(spark, tmp_path):
    path = tmp_path / "registry.xlsx"
    path.write_bytes(
        make_workbook(
            make_text_rows(HEADERS, ["c", "Ente", "t", "1"], ["c", "ENTE", "t", "1"])
        )
    )
    authorities_df = standardize_registry(read_table(spark, path))
    rules = {"bodies": [UniqueKey(["authority_id"]), MaxNullShare("website", 0.1)]}
    report_df = run_checks(spark, {"bodies": authorities_df}, rules)
    assert collect_sorted(report_df, "check_status", "affected_rows") == [
        ("fail", 2),
        ("warn", 2),
    ]


def test_read_table_loads_single_workbook(spark, tmp_path):
    path = tmp_path / "list.xlsx"
    path.write_bytes(
        make_workbook(make_text_rows(["N. civico", "path"], ["007", "NA"], [None, "x"]))
    )
    df = read_table(spark, path)
    assert (df.columns, collect_sorted(df)) == (
        ["N. civico", "path"],
        [("007", "NA"), (None, "x")],
    )
    assert collect_sorted(read_table(spark, path, null_tokens=["NA"])) == [
        ("007", None),
        (None, "x"),
    ]
    path.write_bytes(b"no workbook")
    with pytest.raises(ValueError, match="Cannot read workbook list.xlsx"):
        read_table(spark, path)
