"""Resolve column positions from header text.

Headers vary between files, so positions are computed with column expressions, once per table,
rather than by looping over files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.numbers import parse_numeric
from paytally.functions.text import KeywordMatcher, first_match
from paytally.schemas import Columns


@dataclass(frozen=True)
class HeaderRules:
    """Rules that map one table type's headers to canonical column names.

    Attributes:
        rules: (column, matcher) pairs. Each header cell uses the first matching rule. If several
            cells map to the same column, the leftmost is used.
        figures: The numeric columns and their data types.
        symbols: Characters, besides commas, to ignore when parsing numeric values.
    """

    rules: tuple[tuple[str, KeywordMatcher], ...]
    figures: Columns
    symbols: str = ""

    def map_header(self, header: Column | str) -> Column:
        """Map each header cell to its canonical column name, or null if no rule matches."""
        return F.transform(
            F.transform(header, F.lower),
            lambda cell: first_match(
                (matcher.found_in(cell), name) for name, matcher in self.rules
            ),
        )

    def positions(self, mapped_header: Column | str) -> dict[str, Column]:
        """Build the ``<name>_at`` index columns that :func:`get_cell` requires on each row."""
        names = dict.fromkeys(name for name, _ in self.rules)
        return {
            f"{name}_at": (F.array_position(mapped_header, name) - 1).cast("int")
            for name in names
        }

    def parse_figures(self) -> list[Column]:
        """Parse the numeric values in ``cells`` into typed, named columns."""
        return [
            parse_numeric(get_cell(name), data_type, self.symbols).alias(name)
            for name, data_type in self.figures.items()
        ]


def get_cell(name: str, cells: Column | str = "cells") -> Column:
    """Return the named column's text, or null if the column is missing or the row is too short."""
    return F.get(cells, F.col(f"{name}_at"))


def holds_a_cell(cells: Column | str) -> Column:
    """Check whether a row has at least one non-null cell."""
    return F.array_max(cells).isNotNull()
