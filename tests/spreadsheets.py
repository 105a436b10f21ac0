"""XLSX workbook builders and a naive reference reader for testing the library."""

import io
import re
import zipfile
from collections.abc import Sequence
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def package(rows_xml: str, shared_xml: str = "", namespace: str = MAIN_NS) -> bytes:
    """Build a workbook whose first sheet contains ``rows_xml`` but is stored as ``sheet2.xml``."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{entries}</Relationships>"

    def build_sheet_xml(content: str) -> str:
        return f'<worksheet xmlns="{namespace}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{namespace}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(build_inline_rows_xml([["notes"]])),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{namespace}">{shared_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def build_inline_rows_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Build row XML with inline strings, omitting cell references, which are optional in XLSX."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        "<row>"
        + "".join(cell_template.format(escape(text or "")) for text in row)
        + "</row>"
        for row in rows
    )


def build_workbook(*rows: Sequence[str | None]) -> bytes:
    """Build a workbook from rows of strings. The first row is the header."""
    return package(build_inline_rows_xml(rows))


def read_reference_rows(content: bytes) -> dict[int, dict[str, str]]:
    """Return the header and non-empty rows as ``{row_number: {header: value}}``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        descendants = element.getElementsByTagName(tag)
        return "".join(
            node.data for descendant in descendants for node in descendant.childNodes
        )

    first_sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    rels = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        read_elements("xl/sharedStrings.xml", "si") if has_shared_strings else []
    )

    cells_by_row = {}
    for cell in read_elements(f"xl/{sheet_path}", "c"):
        cell_type, value = cell.getAttribute("t"), extract_text(
            cell, "v"
        ) or extract_text(cell, "t")
        if cell_type == "s":
            value = extract_text(shared_strings[int(value)], "t")
        elif cell_type == "b":
            value = ["false", "true"][int(value)]
        elif value and not cell_type and Decimal(value) % 1 == 0:
            value = f"{Decimal(value):.0f}"
        if value:
            column, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            cells_by_row.setdefault(int(row), {})[column] = value
    return {
        row: {cells_by_row[1].get(column): value for column, value in cells.items()}
        for row, cells in cells_by_row.items()
    }
