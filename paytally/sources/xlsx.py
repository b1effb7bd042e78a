"""Extract cell values as text from an .xlsx file (a zip archive of XML parts)."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# IDs of the built-in date number formats, including the East Asian ones.
_BUILT_IN_DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]{3,}\]|[\\_*].')
_COLUMN_LETTERS = re.compile("[A-Z]{1,3}")
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def _is_date_format(format_code: str) -> bool:
    symbols = set(_FORMAT_LITERALS.sub("", format_code).lower())
    # "m" means minutes when the format also includes hours or seconds.
    return bool(symbols & {"d", "y"}) or ("m" in symbols and not symbols & {"h", "s"})


def _column_index(letters: str) -> int:
    if not _COLUMN_LETTERS.fullmatch(letters):
        raise ValueError(f"bad column {letters!r}")
    return reduce(lambda index, letter: index * 26 + ord(letter) - 64, letters, 0) - 1


class Workbook:
    """An .xlsx reader. Corrupt files raise either on construction or during row iteration."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        workbook = self._parse(main_part)
        self._namespace = workbook.tag[: -len("workbook")]
        relationships = self._links(main_part)
        parts = dict(relationships.values())

        self._tabs = [
            (sheet.get("name"), relationships[value][1])
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        self._shared = [
            self._text(item) for item in self._each(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self._counts_from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, str, int, list[str | None]]]:
        """Yield (sheet_idx, sheet_name, row_idx, cells) for each non-empty row."""
        for sheet_idx, (sheet_name, part) in enumerate(self._tabs):
            row_no = 0
            for row in self._each(part, "row"):
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no < 2**31:
                    raise ValueError(f"bad row number {row_no}")
                if cells := self._cells(row):
                    yield sheet_idx, sheet_name, row_no - 1, cells

    def _cells(self, row: Element) -> list[str | None]:
        values, col_idx = {}, -1
        for cell in row.findall(self._namespace + "c"):
            address = cell.get("r")
            col_idx = _column_index(address.rstrip(digits)) if address else col_idx + 1
            if text := self._value(cell):
                values[col_idx] = text
        return [values.get(col_idx) for col_idx in range(max(values, default=-1) + 1)]

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._namespace + "is")))
        raw_value = cell.findtext(self._namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self._shared[int(raw_value)]
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            return self._iso_date(raw_value)
        return raw_value

    def _text(self, item: Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        text = "".join(run.findtext(self._namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _iso_date(self, serial: str) -> str:
        try:
            days = float(serial) // 1
            # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
            epoch = date(1899, 12, 31 if 0 < days < 60 else 30)
            if self._counts_from_1904:
                epoch = date(1904, 1, 1)
            return (epoch + timedelta(days)).isoformat()
        except (ValueError, OverflowError):
            return serial

    def _find_date_styles(self, part: str) -> set[int]:
        styles = self._parse(part)
        is_date = dict.fromkeys(_BUILT_IN_DATE_FORMAT_IDS, True)
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            is_date[int(num_fmt.get("numFmtId"))] = _is_date_format(
                num_fmt.get("formatCode", "")
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            index
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its (type, target archive member)."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            relationships[rel.get("Id")] = (posixpath.basename(rel.get("Type")), target)
        return relationships

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _each(self, part: str | None, tag: str) -> Iterator[Element]:
        """Stream a part's ``tag`` elements, clearing each after use to limit memory usage."""
        if part is None:
            return
        qualified_tag = self._namespace + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()
