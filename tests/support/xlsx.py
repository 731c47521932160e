"""Read and write xlsx files independently of the library under test, so the two share no bugs."""

import io
import re
import zipfile
from decimal import Decimal
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _relationships_xml(*relationships):
    entries = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(entries)}</Relationships>'


def build_zip(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_xlsx_package(sheets, shared_strings=(), namespace=MAIN_NAMESPACE):
    """Build a workbook from a mapping of sheet name to row XML. Parts are numbered in reverse tab order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    tabs_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="t{i}"/>'
        for i, name in enumerate(sheets)
    )
    relationships = [
        (f"t{i}", "worksheet", part) for i, part in enumerate(parts.values())
    ]
    workbook_xml = f'<workbook xmlns="{namespace}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{tabs_xml}</sheets></workbook>'
    files = {
        "_rels/.rels": _relationships_xml(
            ("main", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            *relationships, ("s", "sharedStrings", "/xl/texts.xml")
        ),
        "xl/texts.xml": f'<sst xmlns="{namespace}">{"".join(f"<si>{s}</si>" for s in shared_strings)}</sst>',
    }
    for name, rows_xml in sheets.items():
        sheet_xml = f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
        files[f"xl/{parts[name]}"] = sheet_xml
    return build_zip(files)


def build_multi_sheet_workbook(sheets, shared=False):
    """Build a workbook from a mapping of sheet name to rows. Values are strings, numbers, or None to omit the cell."""
    shared_strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text_xml = "<t>" + escape(value, {"\r": "&#13;"}) + "</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(text_xml)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    xml_by_sheet = {
        name: "".join(render_row(*entry) for entry in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return build_xlsx_package(xml_by_sheet, shared_strings)


def build_workbook(rows, shared=False):
    return build_multi_sheet_workbook(
        {"Document": rows, "Notes": [["not part of the document"]]}, shared
    )


def _parse_cell_value(cell):
    is_inline = cell.getAttribute("t") == "inlineStr"
    text = "".join(
        node.data
        for node in cell.getElementsByTagName("t" if is_inline else "v")[0].childNodes
    )
    return (
        re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
        if is_inline
        else Decimal(text)
    )


def read_report(path):
    """Return a report's rows by sheet name, validating checksums, cell addresses and column widths."""
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        parts = {
            name: parseString(archive.read(name)).getElementsByTagName
            for name in archive.namelist()
        }
    relationships = parts["xl/_rels/workbook.xml.rels"]("Relationship")
    targets = {
        rel.getAttribute("Id"): f"xl/{rel.getAttribute('Target')}"
        for rel in relationships
    }
    declared_parts = {
        entry.getAttribute("PartName")
        for entry in parts["[Content_Types].xml"]("Override")
    }
    sheets = {}
    for sheet in parts["xl/workbook.xml"]("sheet"):
        part = targets[sheet.getAttribute("r:id")]
        assert f"/{part}" in declared_parts
        rows = [row.childNodes for row in parts[part]("row")]
        for row_number, cells in enumerate(rows, 1):
            addresses = [f"{chr(65 + i)}{row_number}" for i in range(len(rows[0]))]
            assert [cell.getAttribute("r") for cell in cells] == addresses
        (column_spec,) = parts[part]("col")
        assert (column_spec.getAttribute("width"), column_spec.getAttribute("max")) == (
            "20",
            str(len(rows[0])),
        )
        sheets[sheet.getAttribute("name")] = [
            [_parse_cell_value(cell) for cell in cells] for cells in rows
        ]
    return sheets
