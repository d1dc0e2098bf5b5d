"""Build XLSX workbooks from raw XML to test the reader independently of the project's writer."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_archive(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook_from_xml(rows_by_tab, shared_strings=""):
    """Build a workbook from each tab's `<row>` elements, numbering parts in reverse tab order."""
    part_numbers = dict(zip(rows_by_tab, range(len(rows_by_tab), 0, -1), strict=True))
    tabs_xml = "".join(
        f'<sheet name={quoteattr(tab)} r:id="t{n}"/>' for tab, n in part_numbers.items()
    )
    sheet_rels = "".join(
        f'<Relationship Id="t{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/s{n}.xml"/>'
        for n in part_numbers.values()
    )
    strings_rel = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{tabs_xml}</sheets></workbook>'
    rels_xml = (
        f'<Relationships xmlns="{PACKAGE_NS}">{sheet_rels}{strings_rel}</Relationships>'
    )
    parts = {
        "xl/workbook.xml": workbook_xml,
        "xl/_rels/workbook.xml.rels": rels_xml,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
    }
    for tab, rows in rows_by_tab.items():
        sheet_xml = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
        parts[f"xl/worksheets/s{part_numbers[tab]}.xml"] = sheet_xml
    return build_archive(parts)


def build_workbook_from_rows(rows_by_tab):
    """Build a workbook from each tab's rows, storing cell values as shared strings."""
    string_ids = {}

    def build_row_xml(row_no, cells):
        cells_xml = "".join(
            f'<c r="{letter}{row_no}" t="s"><v>{string_ids.setdefault(cell, len(string_ids))}</v></c>'
            for letter, cell in zip(ascii_uppercase, cells or [], strict=False)
            if cell is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    sheets = {
        tab: "".join(
            build_row_xml(*numbered_row) for numbered_row in enumerate(rows, 1)
        )
        for tab, rows in rows_by_tab.items()
    }
    return build_workbook_from_xml(
        sheets, "".join(f"<si><t>{escape(text)}</t></si>" for text in string_ids)
    )
