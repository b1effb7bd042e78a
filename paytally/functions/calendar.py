"""Calendar and fiscal attributes of a month. Fiscal years run from April to March."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 4


def month_index(month: Column | str) -> Column:
    """Return a sequential month index, for month arithmetic and window range frames."""
    return F.year(month) * 12 + F.month(month)


def _fiscal_date(month: Column | str) -> Column:
    return F.add_months(month, 1 - FISCAL_START_MONTH)


def fiscal_year(month: Column | str) -> Column:
    """Return the year in which the month's fiscal year ends, e.g. 2025 for April 2024."""
    return F.year(_fiscal_date(month)) + 1


def fiscal_month(month: Column | str) -> Column:
    """Return the fiscal month number, from 1 (April) to 12 (March)."""
    return F.month(_fiscal_date(month))


def fiscal_label(month: Column | str) -> Column:
    """Return the fiscal year label, e.g. ``FY2024-25`` for April 2024."""
    end_year = fiscal_year(month)
    year_suffix = F.lpad((end_year % 100).cast("string"), 2, "0")
    return F.concat(F.lit("FY"), (end_year - 1).cast("string"), F.lit("-"), year_suffix)


def calendar_columns(month: Column | str = "month") -> dict[str, Column]:
    """Return all calendar and fiscal attributes of a month, for ``DataFrame.withColumns``."""
    return {
        "month_name": F.monthname(month),
        "month_num": F.month(month),
        "quarter": F.quarter(month),
        "year": F.year(month),
        "fy": fiscal_label(month),
        "fy_num": fiscal_year(month),
        "fy_month": fiscal_month(month),
    }


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
