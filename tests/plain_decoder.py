"""Naive reference workbook decoder for cross-checking results. Supports only the sample files."""

from __future__ import annotations

import html
import io
import re
from datetime import date, timedelta
from zipfile import BadZipFile, ZipFile

_DATE_STYLES = ("2", "3", "4")


def _find_xml_elements(tag: str, xml: str) -> list[tuple[dict, str]]:
    matches = re.findall(rf"<{tag}((?: [^>]*?)?)(?:/>|>(.*?)</{tag}>)", xml, re.DOTALL)
    return [
        (dict(re.findall(r'([\w:]+)="([^"]*)"', attrs)), body)
        for attrs, body in matches
    ]


def _text(xml: str) -> str:
    return html.unescape("".join(body for _, body in _find_xml_elements("t", xml)))


def _cells(row_xml: str, shared_strings: list[str]) -> list[str | None]:
    cells = []
    for cell, body in _find_xml_elements("c", row_xml):
        text = _text(body) or "".join(
            raw_value for _, raw_value in _find_xml_elements("v", body)
        )
        if cell.get("t") == "s":
            text = shared_strings[int(text)]
        elif cell.get("s") in _DATE_STYLES:
            text = str(date(1899, 12, 30) + timedelta(int(text)))
        if text:
            cells += [None] * (ord(cell["r"][0]) - ord("A") - len(cells)) + [text]
    return cells


def reference_decode_workbooks(files: list[dict]) -> list[tuple]:
    """Decode ``workbook_files`` records into ``sheet_rows`` tuples."""
    rows = []
    for file in files:
        key = (file["network_id"], file["path"])
        try:
            archive = ZipFile(io.BytesIO(file["content"]))
        except BadZipFile:
            rows.append((*key, 0, None, 0, None, "unreadable"))
            continue
        members = archive.namelist()
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode() for name in members
        }
        shared_strings = [
            _text(item)
            for _, item in _find_xml_elements("si", parts.get("sharedStrings.xml", ""))
        ]
        relationships = _find_xml_elements(
            "Relationship", parts["_rels/workbook.xml.rels"]
        )
        targets = {rel["Id"]: rel["Target"] for rel, _ in relationships}
        for sheet_idx, (sheet, _) in enumerate(
            _find_xml_elements("sheet", parts["workbook.xml"])
        ):
            for row, body in _find_xml_elements("row", parts[targets[sheet["r:id"]]]):
                if cells := _cells(body, shared_strings):
                    name = html.unescape(sheet["name"])
                    rows.append((*key, sheet_idx, name, int(row["r"]) - 1, cells, None))
    return rows
