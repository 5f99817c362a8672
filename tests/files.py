"""CSV and XLSX test file builders, and independent reference parsers to check the library against."""

import csv
import html
import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

from quayside.schemas import REPORT_CELLS
from quayside.vocabulary import CONCORDANCE_HEADERS, REPORT_HEADERS

Grid = Sequence[Sequence[str | None]]

PREAMBLE = [["monthly table"], [], ["기간", "2020.12 ~ 2021.03"], ["unit: kUSD, ton"]]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def headers(kind: str) -> list[str]:
    return [REPORT_HEADERS[column] for column in REPORT_CELLS[kind]]


def build_csv(grid: Grid, newline: str = "\n", bom: bool = False) -> bytes:
    def escape_field(text: str | None) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if text and re.search('[",\r\n]', text)
            else text or ""
        )

    return "".join(",".join(map(escape_field, row)) + newline for row in grid).encode(
        "utf-8-sig" if bom else "utf-8"
    )


def build_workbook_from_xml(
    rows_xml: str, strings_xml: str = "", sheet: str = "worksheets/sheet1.xml"
) -> bytes:
    """Build an XLSX workbook from the XML for its rows and shared strings."""
    relationships = (
        f'<Relationship Id="r1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{sheet}"/>'
    )
    relationships += f'<Relationship Id="r2" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    sheets = '<sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        workbook.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        workbook.writestr(
            f"xl/{sheet}",
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        )
        workbook.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        )
    return buffer.getvalue()


def build_xlsx(grid: Grid, inline: bool = False) -> bytes:
    """Build an XLSX workbook of text cells, omitting blank cells and rows."""
    strings, rows = [], []
    for row_no, row in enumerate(grid, 1):
        cells = []
        for letter, text in zip(ascii_uppercase, row):
            if text:
                text_xml = (
                    f'<t xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</t>'
                )
                body = (
                    f't="inlineStr"><is>{text_xml}</is>'
                    if inline
                    else f't="s"><v>{len(strings)}</v>'
                )
                strings.append(f"<si>{text_xml}</si>")
                cells.append(f'<c r="{letter}{row_no}" {body}</c>')
        if cells:
            rows.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return build_workbook_from_xml("".join(rows), "".join(strings))


def _read_grid(file_name: str, content: bytes) -> dict[int, list[str]]:
    """Return the first 26 cells of each row, keyed by row number, or an empty dict if the file is unreadable."""
    try:
        if file_name.endswith(".csv"):
            records = csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            )
            return {
                row_no: [*row, *[""] * 26][:26] for row_no, row in enumerate(records, 1)
            }
        workbook = zipfile.ZipFile(io.BytesIO(content))
    except (UnicodeDecodeError, csv.Error, zipfile.BadZipFile):
        return {}
    shared_strings = re.findall(
        r"<si><t[^>]*>(.*?)</t>", workbook.read("xl/sharedStrings.xml").decode(), re.S
    )
    grid: dict[int, list[str]] = {}
    sheet = workbook.read("xl/worksheets/sheet1.xml").decode()
    for letter, row_no, cell_type, body in re.findall(
        r'<c r="([A-Z])(\d+)" t="(\w+)">(.*?)</c>', sheet, re.S
    ):
        text = re.sub("<[^>]*>", "", body)
        row = grid.setdefault(int(row_no), [""] * 26)
        row[ascii_uppercase.index(letter)] = html.unescape(
            shared_strings[int(text)] if cell_type == "s" else text
        )
    return grid


def _extract_data_rows(
    file: Mapping,
    grid: dict[int, list[str]],
    header_row: int,
    column_indices: dict[str, int],
) -> list[dict]:
    metadata = {key: file[key] for key in ("file_id", "folder", "file_name")}
    return [
        {
            **metadata,
            "row_no": row_no,
            **{name: row[index] or None for name, index in column_indices.items()},
        }
        for row_no, row in grid.items()
        if row_no > header_row and any(row[index] for index in column_indices.values())
    ]


def expected_reports(archive: Iterable[Mapping]) -> dict[int, list[dict] | None]:
    """Map each report file's ID to its expected rows, or to None if the file should be rejected."""
    reports = {}
    for file in archive:
        if file["folder"] in REPORT_CELLS and file["file_name"].endswith(
            (".csv", ".xlsx")
        ):
            grid = _read_grid(file["file_name"], file["content"])
            reports[file["file_id"]] = None
            if set(headers(file["folder"])) <= set(grid.get(5, [])):
                column_indices = {
                    name: grid[5].index(REPORT_HEADERS[name])
                    for name in REPORT_CELLS[file["folder"]]
                }
                reports[file["file_id"]] = _extract_data_rows(
                    file, grid, 5, column_indices
                )
    return reports


def expected_classification_rows(archive: Iterable[Mapping]) -> list[dict]:
    """Return the expected rows of the classification workbooks with a sequential ``src_order``."""
    rows = []
    for file in archive:
        if file["folder"] == "concordance" and file["file_name"].endswith(".xlsx"):
            grid = _read_grid(file["file_name"], file["content"])
            if set(CONCORDANCE_HEADERS.values()) <= set(grid.get(2, [])[1:15]):
                column_indices = {
                    name: grid[2].index(header, 1)
                    for name, header in CONCORDANCE_HEADERS.items()
                }
                rows += _extract_data_rows(file, grid, 2, {"hs10": 1, **column_indices})
    rows.sort(key=lambda row: (row["file_name"], row["file_id"], row["row_no"]))
    return [{**row, "src_order": index} for index, row in enumerate(rows)]
