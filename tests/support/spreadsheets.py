"""Small XLSX workbook builder and a reference upload parser that shares no code with the library."""

import html
import io
import re
import zipfile
from xml.sax.saxutils import escape

import pandas as pd

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="rId{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def text_cell(cell_ref: str, text: str) -> str:
    return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def build_workbook(
    first_sheet_xml: str, second_sheet_xml: str = "", shared_strings_xml: str = ""
) -> bytes:
    """Build an XLSX workbook from row XML. The first sheet is stored as ``sheet2.xml``."""
    sheets = '<sheet name="A" sheetId="2" r:id="rId2"/><sheet name="B" sheetId="1" r:id="rId1"/>'
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{shared_strings_xml}</sst>',
    }
    for file_stem, rows_xml in (
        ("sheet1", second_sheet_xml),
        ("sheet2", first_sheet_xml),
    ):
        parts[f"xl/worksheets/{file_stem}.xml"] = (
            f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def _workbook_grid(content: bytes) -> list[list[str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"<[^>]*>", "", xml))

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cell_pattern = r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>'
    cells = {
        (int(row), column): extract_text(
            shared_strings[int(extract_text(inner))] if 't="s"' in attrs else inner
        )
        for column, row, attrs, inner in re.findall(
            cell_pattern, parts[f"xl/{target}"], re.DOTALL
        )
    }
    last_row = max((row for (row, _), value in cells.items() if value), default=1)
    return [
        [cells.get((row, column), "") for column in "ABCDEFGH"]
        for row in range(1, last_row + 1)
    ]


def _csv_grid(content: bytes) -> list[list[str]]:
    text = io.StringIO(content.decode("utf-8-sig"), newline="")
    return pd.read_csv(text, header=None, dtype=str, na_filter=False).values.tolist()


def reference_parse_upload(
    filename: str | None, content: bytes | None
) -> tuple[str | None, list[tuple]]:
    """Return ``(error_code, [])`` for an invalid file, otherwise ``(None, [(policy_number, element_id), ...])``."""
    extension = (filename or "").lower().rpartition(".")[2]
    if extension not in ("csv", "xlsx"):
        return "BAD_EXTENSION", []
    try:
        header, *rows = (_csv_grid if extension == "csv" else _workbook_grid)(
            content or b""
        )
    except (ValueError, zipfile.BadZipFile):
        return "UNREADABLE", []
    if "POLICY_NUMBER" not in header:
        return "MISSING_COLUMN", []
    records = [dict(zip(header, row)) for row in rows]
    return None, [
        (row["POLICY_NUMBER"] or None, row.get("ELEMENT_ID") or None) for row in records
    ]
