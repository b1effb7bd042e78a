"""Heuristic fallback parser for month labels that match no known format.

A wrong month is worse than a dropped row, so only labels with one plausible interpretation are
parsed. Ranges, fiscal years, quarters and free text return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.months import MONTH_NAMES, make_month_start, month_number
from paytally.functions.text import first_match

# Every month name prefix of at least three letters, such as Sept or Janu.
_MONTH_PREFIXES = [
    name[:size] for name in MONTH_NAMES for size in range(3, len(name) + 1)
]
_MONTH_NAME_PATTERN = f"(?<month>{'|'.join(_MONTH_PREFIXES).lower()})"
_MONTH_NUMBER_PATTERN = r"(?<month>0?[1-9]|1[0-2])"
_DAY_PATTERN = r"(?:0?[1-9]|[12]\d|3[01])(?: (?:st|nd|rd|th))?"
_FULL_YEAR_PATTERN = r"(?<year>(?:19|20)\d\d)"
_YEAR_PATTERN = r"(?<year>(?:19|20)?\d\d)"

# Token patterns, tried in order. Day-first takes precedence when month-first also matches.
_DATE_PATTERNS = (
    rf"(?:{_DAY_PATTERN} )?{_MONTH_NAME_PATTERN} {_YEAR_PATTERN}",
    rf"{_MONTH_NAME_PATTERN} {_DAY_PATTERN} {_FULL_YEAR_PATTERN}",
    rf"{_FULL_YEAR_PATTERN} {_MONTH_NAME_PATTERN}(?: {_DAY_PATTERN})?",
    rf"(?:{_DAY_PATTERN} )?{_MONTH_NUMBER_PATTERN} {_FULL_YEAR_PATTERN}",
    rf"{_MONTH_NUMBER_PATTERN} {_DAY_PATTERN} {_FULL_YEAR_PATTERN}",
    rf"{_FULL_YEAR_PATTERN} (?:m )?{_MONTH_NUMBER_PATTERN}(?: {_DAY_PATTERN})?",
    rf"{_FULL_YEAR_PATTERN}(?<month>0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])?",
)

# Text to ignore when parsing: times of day, bracketed notes and status words.
_NOISE_PATTERN = (
    r"t?\d\d?:\d\d(?::\d\d(?:\.\d+)?)?z?|\([^()]*\)|\[[^\[\]]*\]|provisional|revised"
)


def guess_month(label: Column | str) -> Column:
    """Parse a label like ``Sept'23`` or ``2023/04*`` to the first day of its month, or null."""
    cleaned = F.regexp_replace(F.lower(label), _NOISE_PATTERN, " ")
    tokens = F.array_join(F.regexp_extract_all(cleaned, F.lit(r"\p{L}+|\d+"), 0), " ")
    year_month = first_match(
        (
            tokens.rlike(f"^{pattern}$"),
            F.regexp_replace(tokens, f"^{pattern}$", "${year} ${month}"),
        )
        for pattern in _DATE_PATTERNS
    )
    # Bind the match to a lambda variable so it is evaluated once rather than on every reference.
    return F.get(F.transform(F.array(F.split(year_month, " ")), _month_from_match), 0)


def _month_from_match(reading: Column) -> Column:
    year, month = F.get(reading, 0), F.get(reading, 1)
    month_num = F.when(month.rlike(r"\d"), month.try_cast("int")).otherwise(
        month_number(month)
    )
    return make_month_start(year, month_num)
