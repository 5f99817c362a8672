"""Decode the bytes of a CSV file or Excel workbook into rows of strings. This code runs on the executors."""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple
from xml.etree import ElementTree

from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A row is a 1-based row number and its non-empty cells keyed by 0-based column index. A decoder yields
# a file's rows in order and raises ValueError if the file cannot be decoded.
SheetRow = tuple[int, dict[int, str]]
Decoder = Callable[[bytes], Iterable[SheetRow]]

_CHUNK_BYTES = 64 * 1024
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
)


class SheetLayout(NamedTuple):
    """Column layout of a sheet. Columns are located by ``headers`` in ``header_row`` or by ``fixed`` index.

    If ``span`` is set, headers outside that column range are ignored.
    """

    header_row: int
    headers: Mapping[str, str]
    fixed: Mapping[str, int]
    span: range | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the selected columns, in output order."""
        return [*self.fixed, *self.headers]


def column_number(letters: str) -> int:
    """Convert spreadsheet column letters to a 0-based index: A is 0 and AA is 26."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def decode_csv(content: bytes) -> Iterator[SheetRow]:
    """Yield the rows of a UTF-8 CSV file. Raises ValueError if it is truncated mid-character or in a quoted cell."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    try:
        records = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
        for row_no, cells in enumerate(records, 1):
            yield row_no, {col_idx: text for col_idx, text in enumerate(cells) if text}
    except (UnicodeDecodeError, csv.Error) as error:
        raise ValueError(f"not a readable CSV file: {error}") from error


def _iter_children(
    workbook: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of an element in an XML part, removing parsed ones from the tree to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with workbook.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for element in document.findall(parent_path):
                yield from element[:-1]
                del element[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic runs."""
    ns = _namespace(item)
    text = item.findtext(f"{ns}t") or "".join(
        run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    ns = _namespace(row)
    inline_tag = f"{ns}is"
    value_tag = f"{ns}v"
    col_idx = -1
    cells = {}
    for cell in row.findall(f"{ns}c"):
        address = cell.get("r")
        inline = cell.find(inline_tag)
        text = cell.findtext(value_tag)
        col_idx = (
            column_number(address.rstrip("0123456789")) if address else col_idx + 1
        )
        if inline is not None:
            text = _parse_string_item(inline)
        elif text and cell.get("t") == "s":
            text = shared_strings[int(text)]
        if text:
            cells[col_idx] = text
    return cells


def _find_workbook_parts(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the ZIP member paths of the first sheet and of the shared string tables."""
    rels = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    members = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target", "")))[
            1:
        ]
        for rel in rels
    }
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    string_parts = [
        members[rel.get("Id")]
        for rel in rels
        if rel.get("Type", "").endswith("/sharedStrings")
    ]
    return members[sheet_rel_id], string_parts


def decode_xlsx(content: bytes) -> Iterator[SheetRow]:
    """Yield the rows of a workbook's first sheet, with each cell's raw stored value as a string."""
    try:
        workbook = zipfile.ZipFile(io.BytesIO(content))
        sheet_part, string_parts = _find_workbook_parts(workbook)
        shared_strings = [
            _parse_string_item(item)
            for part in string_parts
            for item in _iter_children(workbook, part, "{*}sst")
        ]
        row_no = 0
        for row in _iter_children(workbook, sheet_part, "{*}worksheet/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, _parse_row_cells(row, shared_strings)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"not a readable workbook: {error}") from error


def refuse_xls(_: bytes) -> Iterator[SheetRow]:
    """Placeholder ``.xls`` decoder that always raises, so these downloads are reported rather than silently skipped."""
    raise ValueError("no decoder for .xls was given")


DECODERS: Mapping[str, Decoder] = {"csv": decode_csv, "xlsx": decode_xlsx}


def align_rows(
    rows: Iterable[SheetRow], layout: SheetLayout
) -> list[tuple[int, list[str | None]]]:
    """Project the rows below the header onto ``layout.columns``, dropping rows whose selected cells are all empty.

    If a header is duplicated, the leftmost column is used. Raises ValueError if a header is missing.
    """
    rows = iter(rows)
    header = next((cells for row_no, cells in rows if row_no == layout.header_row), {})
    span_indices = (
        idx
        for idx in sorted(header, reverse=True)
        if layout.span is None or idx in layout.span
    )
    index_by_header = {
        header[idx]: idx for idx in span_indices if idx not in layout.fixed.values()
    }
    missing = [text for text in layout.headers.values() if text not in index_by_header]
    if missing:
        raise ValueError(
            f"row {layout.header_row} lacks the headers {', '.join(missing)}"
        )
    col_indices = [
        *layout.fixed.values(),
        *(index_by_header[text] for text in layout.headers.values()),
    ]
    data_rows = (
        (row_no, [cells.get(idx) for idx in col_indices]) for row_no, cells in rows
    )
    return [(row_no, cells) for row_no, cells in data_rows if any(cells)]
