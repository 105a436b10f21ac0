"""Read and write the cells of an ``.xlsx`` workbook as strings, for use inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from functools import cache
from itertools import islice, repeat, zip_longest
from string import ascii_uppercase, digits
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits of the file format.
MAX_SHEET_ROWS = 1_048_576
MAX_CELL_LENGTH = 32_767
_MAX_EXPONENT = 308
_READ_CHUNK_BYTES = 2**15
_BLOCK_CHARACTERS = 2**21
_ROWS_PER_BATCH = 1_000

# Characters that are illegal in XML are escaped as _xHHHH_. So is the leading underscore of
# literal text that would otherwise be read as an escape sequence.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ILLEGAL_XML_CHARS = r"\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff"
_CHARS_TO_ESCAPE_PATTERN = re.compile(
    rf"[{_ILLEGAL_XML_CHARS}]|_(?=x[0-9A-Fa-f]{{4}}[_{_ILLEGAL_XML_CHARS}])"
)
_ESCAPE_PREFILTER_PATTERN = r"[&<>\x00-\x1f\x{fffe}\x{ffff}]|_x"

# Static parts of a single-sheet workbook, as defined by ECMA-376.
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_SHEET_START = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'
_SHEET_END = "</sheetData></worksheet>"
_TEXT_START = '" t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
}


class _Tags(NamedTuple):
    """XML tag names, qualified with the workbook's namespace."""

    si: str
    row: str
    c: str
    v: str
    r: str
    t: str


class _SharedStrings:
    """The shared string table that cells index into, packed into one buffer to save memory."""

    def __init__(self, texts: Iterable[str]):
        self._bytes = bytearray()
        self._bounds = array("q", [0])
        for text in texts:
            self._bytes += text.encode()
            self._bounds.append(len(self._bytes))

    def __getitem__(self, number: int) -> str:
        return self._bytes[self._bounds[number] : self._bounds[number + 1]].decode()


def read_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield ``(row number, cells by column number)`` for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_path = _read_relationships(package, "")["officeDocument"]
        part_paths = _read_relationships(package, workbook_path)
        sheet = ElementTree.fromstring(package.read(workbook_path)).find(
            "{*}sheets/{*}sheet"
        )
        tags = _Tags(
            *(sheet.tag.removesuffix("sheet") + name for name in _Tags._fields)
        )
        sheet_path = next(
            part_paths[value] for name, value in sheet.items() if name.endswith("}id")
        )
        strings_path = part_paths.get("sharedStrings")
        entries = (
            _iter_elements(package, strings_path, "*", tags.si) if strings_path else ()
        )
        shared_strings = _SharedStrings(
            _read_rich_text(entry, tags) for entry in entries
        )

        row_no, parse_column = 0, cache(_parse_column_number)
        for row in _iter_elements(package, sheet_path, "*/{*}sheetData", tags.row):
            row_no = int(row.get("r", row_no + 1))
            cells, column_no = {}, 0
            for cell in row.findall(tags.c):
                column_no = (
                    parse_column(cell.get("r", "").rstrip(digits)) or column_no + 1
                )
                if text := _read_cell_text(cell, shared_strings, tags):
                    cells[column_no] = text
            if cells:
                yield row_no, cells


def write_sheet(target: BinaryIO, rows: Iterable[Sequence[str | None]]) -> None:
    """Stream rows of up to 26 string cells into a single-sheet workbook."""
    rows = iter(rows)
    batches = iter(lambda: [row or [None] for row in islice(rows, _ROWS_PER_BATCH)], [])
    write_sheet_batches(
        target,
        (
            [_to_string_array(cells) for cells in zip_longest(*batch)]
            for batch in batches
        ),
    )


def write_sheet_batches(
    target: BinaryIO, batches: Iterable[Sequence[pa.Array]]
) -> None:
    """Like ``write_sheet``, but for consecutive batches of rows given as Arrow columns."""
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, part in _STATIC_PARTS.items():
            package.writestr(zipfile.ZipInfo(name), part)
        with package.open(_SHEET_PATH, "w") as sheet:
            sheet.write(_SHEET_START.encode())
            start_row = 1
            for columns in batches:
                row_numbers = pa.array(start_row + np.arange(len(columns[0]))).cast(
                    pa.string()
                )
                cells = map(
                    _build_cell_xml, ascii_uppercase, repeat(row_numbers), columns
                )
                rows = pc.binary_join_element_wise(
                    '<row r="', row_numbers, '">', *cells, "</row>", ""
                )
                row_list = pa.ListArray.from_arrays([0, len(rows)], rows)
                sheet.write(pc.binary_join(row_list, "")[0].as_buffer())
                start_row += len(rows)
            sheet.write(_SHEET_END.encode())


def is_unmodified_export(content: bytes) -> bool:
    """Return whether ``write_sheet_batches`` wrote this workbook and nothing has re-saved it."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return package.namelist() == [*_STATIC_PARTS, _SHEET_PATH] and all(
                package.read(name) == part.encode()
                for name, part in _STATIC_PARTS.items()
            )
    except zipfile.BadZipFile:
        return False


def read_sheet_batches(content: bytes, n_columns: int) -> Iterator[list[pa.Array]]:
    """Read a workbook written by ``write_sheet_batches`` as batches of ``n_columns`` columns.

    Empty rows are skipped and empty cells are null. The markup is fixed, so it is parsed with a
    regex without building an XML tree. Any other content in the sheet raises ``ValueError``.
    """
    letters = ascii_uppercase[:n_columns]
    cell_patterns = (
        rf'(?:<c r="{letter}\d+{_TEXT_START}([^<]*){_TEXT_END})?' for letter in letters
    )
    row_pattern = re.compile(rf'<row r="\d+">{"".join(cell_patterns)}</row>')
    with (
        zipfile.ZipFile(io.BytesIO(content)) as package,
        io.TextIOWrapper(package.open(_SHEET_PATH), "utf-8", newline="") as sheet,
    ):
        remainder = sheet.read(len(_SHEET_START)).removeprefix(_SHEET_START)
        while chunk := sheet.read(_BLOCK_CHARACTERS):
            parts = row_pattern.split(remainder + chunk)
            remainder = parts.pop()
            if any(parts[:: n_columns + 1]):
                raise ValueError("the sheet was altered after it had been written")
            columns = [
                _to_string_array(parts[i :: n_columns + 1])
                for i in range(1, n_columns + 1)
            ]
            has_value = pc.coalesce(*columns).is_valid()
            yield [
                _transform_matching(column.filter(has_value), "&|_x", _plain)
                for column in columns
            ]
    if remainder != _SHEET_END:
        raise ValueError("the sheet was altered after it had been written")


def _to_string_array(values: Sequence[str | None]) -> pa.Array:
    return pa.array(values, pa.string())


def _build_cell_xml(letter: str, row_numbers: pa.Array, texts: pa.Array) -> pa.Array:
    escaped = _transform_matching(texts, _ESCAPE_PREFILTER_PATTERN, _escape)
    parts = f'<c r="{letter}', row_numbers, _TEXT_START, escaped, _TEXT_END
    has_text = pc.not_equal(texts, "").fill_null(False)
    return pc.if_else(has_text, pc.binary_join_element_wise(*parts, ""), "")


def _transform_matching(
    texts: pa.Array, pattern: str, transform: Callable[[str], str]
) -> pa.Array:
    """Apply ``transform`` to the strings matching ``pattern``; the rest never leave Arrow."""
    mask = pc.match_substring_regex(texts, pattern).fill_null(False)
    replacements = [transform(text) for text in texts.filter(mask).to_pylist()]
    return (
        pc.replace_with_mask(texts, mask, _to_string_array(replacements))
        if replacements
        else texts
    )


def _plain(markup: str) -> str:
    return _unescape(unescape(markup, {"&#13;": "\r"}))


def _read_relationships(package: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the paths of the parts a part references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    rels_xml = package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    part_paths = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        part_paths[rel.get("Id")] = part_paths[posixpath.basename(rel.get("Type"))] = (
            target
        )
    return part_paths


def _iter_elements(
    package: zipfile.ZipFile, part_path: str, parent: str, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` children of ``parent``, removing each from the tree once it is parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def pop_children(end: int | None) -> Iterator[Element]:
        for container in document.findall(parent):
            children, container[:end] = container[:end], []
            yield from (child for child in children if child.tag == tag)

    with package.open(part_path) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            parser.feed(chunk)
            yield from pop_children(-1)
    parser.close()
    yield from pop_children(None)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


def _read_cell_text(
    cell: Element, shared_strings: _SharedStrings, tags: _Tags
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join([_read_rich_text(child, tags) for child in cell])
    raw_value = cell.findtext(tags.v)
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "true" if raw_value in ("1", "true") else "false"
    if cell_type == "n":
        number = Decimal(raw_value)
        if (
            number.is_finite()
            and number.adjusted() <= _MAX_EXPONENT
            and number == int(number)
        ):
            return str(int(number))
    return _unescape(raw_value)


def _read_rich_text(element: Element, tags: _Tags) -> str:
    """Concatenate an element's plain text and rich text runs, ignoring phonetic runs."""
    text = _unescape(element.findtext(tags.t, ""))
    for run in element.findall(tags.r):
        text += _unescape(run.findtext(tags.t, ""))
    return text


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _escape(text: str) -> str:
    if "_x" in text or not text.isprintable():
        text = _CHARS_TO_ESCAPE_PATTERN.sub(
            lambda match: f"_x{ord(match[0]):04X}_", text
        )
    return escape(text).replace("\r", "&#13;")
