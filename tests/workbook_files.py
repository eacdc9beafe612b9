"""Helpers for building small synthetic XLSX workbooks from raw XML."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date, style 2 a custom date, and style 3 a number with a text suffix.
STYLES = f"""<styleSheet {MAIN_XMLNS}><numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def make_text_rows(*rows) -> str:
    """Build worksheet row XML with inline string cells; None produces an empty cell."""

    def make_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(make_cell, row))}</row>" for row in rows)


def make_workbook(rows_xml: str, shared_strings: str = "", settings: str = "") -> bytes:
    """Build a workbook whose first sheet contains `rows_xml` but is stored as sheet2.xml."""

    def make_relationships(**targets: str) -> str:
        relationships = (
            f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NAMESPACE}/{name.rstrip("12")}" Target="{target}"/>'
            for name, target in targets.items()
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def make_sheet(sheet_data: str) -> str:
        return (
            f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
        )

    sheets = (
        '<sheet name="Data" r:id="worksheet2"/><sheet name="Notes" r:id="worksheet1"/>'
    )
    parts = {
        "_rels/.rels": make_relationships(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{settings}<sheets>{sheets}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": make_relationships(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/sheet2.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": make_sheet(make_text_rows(["not this one"])),
        "xl/worksheets/sheet2.xml": make_sheet(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
