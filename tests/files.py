"""Helpers for building minimal XLSX workbooks from raw XML. All content is synthetic test data."""

from __future__ import annotations

import io
from collections.abc import Mapping
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

YEARLY_HEADER = ["Month", "No. of banks", "Volume (Mn)", "Value (Cr)"]
QUALITY_HEADER = ["Bank Name", "Total Volume", "Approved %", "BD%", "TD%"]
FLOW_HEADER = [
    "Bank Name",
    "Month",
    "Remitter Volume",
    "Remitter Value",
    "Beneficiary Volume",
]


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def build_raw_workbook(
    sheets: Mapping[str, str], shared: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from raw row XML. Worksheet parts are numbered in reverse tab order."""
    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [("worksheet", sheet_path) for sheet_path in sheet_paths]
    members = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("sharedStrings", "/xl/texts.xml"), ("styles", "styles.xml")]
        ),
        "xl/texts.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    for sheet_path, rows_xml in zip(sheet_paths, sheets.values()):
        members[f"xl/{sheet_path}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(**sheets: list[list[str]]) -> bytes:
    """Build a workbook of inline string cells, with one keyword argument per sheet."""

    def build_row_xml(cells: list[str]) -> str:
        cell_elements = (
            f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in cells
        )
        return f"<row>{''.join(cell_elements)}</row>"

    return build_raw_workbook(
        {name: "".join(map(build_row_xml, rows)) for name, rows in sheets.items()}
    )


def write_files(root: Path, files: Mapping[str, bytes | str]) -> str:
    """Write each file to its relative path under ``root`` and return the root path."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)
