"""Parse month labels in the formats that publishers use.

Each format is named by an example. Labels are matched with regexes rather than Spark's date parser,
which treats two-digit years as 20xx and incurs an exception for every label that does not match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.text import SPACE_PATTERN, first_match

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SHORT_NAMES = tuple(name[:3] for name in MONTH_NAMES)

_FULL_NAME_PATTERN = f"(?:{'|'.join(MONTH_NAMES)})"
_SHORT_NAME_PATTERN = f"(?:{'|'.join(SHORT_NAMES)})"
_MONTH_NUMBER_PATTERN = r"(?:0?[1-9]|1[0-2])"
_YEAR_PATTERN = r"(?!0000)\d{4}"

FORMAT_PATTERNS = {
    "April-2023": rf"{_FULL_NAME_PATTERN}-{_YEAR_PATTERN}",
    "Apr-2023": rf"{_SHORT_NAME_PATTERN}-{_YEAR_PATTERN}",
    "April 2023": rf"{_FULL_NAME_PATTERN} {_YEAR_PATTERN}",
    "Apr 2023": rf"{_SHORT_NAME_PATTERN} {_YEAR_PATTERN}",
    "April-23": rf"{_FULL_NAME_PATTERN}-\d\d",
    "Apr-23": rf"{_SHORT_NAME_PATTERN}-\d\d",
    "04/2023": rf"{_MONTH_NUMBER_PATTERN}/{_YEAR_PATTERN}",
    "2023-04": rf"{_YEAR_PATTERN}-{_MONTH_NUMBER_PATTERN}",
    "28-04-2023": rf"\d\d?-{_MONTH_NUMBER_PATTERN}-{_YEAR_PATTERN}",
}
ALL_FORMATS = tuple(FORMAT_PATTERNS)
DAY_FORMAT = "28-04-2023"
ANY_FORMAT = "any"

# Date cells are decoded as ISO dates. They have no source text format, so they match every format.
DATE_CELL_FORMAT = "iso"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"


def matches_any_format(label: Column | str, forms: Sequence[str]) -> Column:
    """Return whether the stripped label is an ISO date or matches a format in ``forms``."""
    pattern = "|".join([_ISO_DATE_PATTERN, *(FORMAT_PATTERNS[fmt] for fmt in forms)])
    return F.rlike(
        label, F.lit(rf"^{SPACE_PATTERN}*+(?i:{pattern}){SPACE_PATTERN}*+\z")
    )


def first_form(label: Column | str) -> Column:
    """Return the first format that matches the label, ``iso`` for a date cell, or null."""
    cases = ((matches_any_format(label, [fmt]), fmt) for fmt in FORMAT_PATTERNS)
    return first_match([(matches_any_format(label, []), DATE_CELL_FORMAT), *cases])


def alternate_format(primary_fmt: Column | str, month: Column | str) -> Column:
    """Return the short-name format for May, whose full and short names are the same; else null."""
    return F.when(
        F.month(month) == 5, F.replace(primary_fmt, F.lit("April"), F.lit("Apr"))
    )


def month_number(name: Column) -> Column:
    """Return 1 to 12 for text that starts with an English month abbreviation, otherwise 0."""
    return F.find_in_set(
        F.lower(F.substring(name, 1, 3)), F.lit(",".join(SHORT_NAMES).lower())
    )


def _parse_year(digits: Column) -> Column:
    year = digits.try_cast("int")
    return F.when(F.length(digits) == 2, 1969 + F.pmod(year - 69, 100)).otherwise(year)


def make_month_start(year_digits: Column, month: Column) -> Column:
    """Return the first day of a month, or null if invalid. Two-digit years map to 1969-2068."""
    is_valid = (year_digits != "0000") & month.between(1, 12)
    return F.when(is_valid, F.make_date(_parse_year(year_digits), month, F.lit(1)))


def parse_date(label: Column | str, forms: Sequence[str] = ALL_FORMATS) -> Column:
    """Parse a label in one of ``forms`` to a date, or null if invalid. The day defaults to 1."""
    name = F.regexp_extract(label, "[A-Za-z]+", 0)
    year = F.regexp_extract(label, r"\d+", 0)
    date_parts = F.regexp_extract_all(label, F.lit(r"\d+"), 0)
    year_first = F.when(F.length(year) == 4, date_parts).otherwise(
        F.reverse(date_parts)
    )
    date = F.when(name == "", F.array_join(year_first, "-").try_cast("date")).otherwise(
        F.make_date(_parse_year(year), month_number(name), F.lit(1))
    )
    return F.when(matches_any_format(label, forms), date)


def parse_month(label: Column | str, forms: Sequence[str] = ALL_FORMATS) -> Column:
    """Parse a label in one of ``forms`` to the first day of its month, or null if invalid."""
    return F.trunc(parse_date(label, forms), "month")


def select_dominant_format(
    match_counts: Mapping[str, Column], total: Column, threshold_pct: int
) -> Column:
    """Return the first format matching over ``threshold_pct`` percent of labels, else ``any``."""
    return first_match(
        (count * 100 > total * threshold_pct, fmt)
        for fmt, count in match_counts.items()
    ).otherwise(ANY_FORMAT)


def month_in_file_name(path: Column | str) -> Column:
    """Parse the month from the first ``_jan_2025`` or ``_01_2025`` in a file name, or null."""
    file_name = F.lower(F.substring_index(path, "/", -1))
    month, year = (
        F.regexp_extract(file_name, r"_([a-z]{3}|\d{2})_(\d{4})", i) for i in (1, 2)
    )
    month_num = F.when(F.length(month) == 2, month.try_cast("int")).otherwise(
        month_number(month)
    )
    return F.when(year != "", make_month_start(year, month_num))
