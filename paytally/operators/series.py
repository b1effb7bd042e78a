"""Calendar-aware window frames for monthly time series.

A series has at most one row per month, so every window here is bounded by the number of months,
regardless of how many source rows were ingested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.functions.calendar import month_index

MONTH_NO = "month_no"


def build_month_window(
    df: DataFrame, by: Sequence[str], month_col: str
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with a ``month_no`` column, and a per-series window ordered by it.

    All frames derived from the window share one shuffle and one sort. Row frames skip over
    gaps in a series; range frames count calendar months.
    """
    return df.withColumn(MONTH_NO, month_index(month_col)), Window.partitionBy(
        *by
    ).orderBy(MONTH_NO)


def lag_months(column: Column | str, months: int, window: WindowSpec) -> Column:
    """Lag ``column`` by exactly ``months`` calendar months; null if that month is missing."""
    return F.max(column).over(window.rangeBetween(-months, -months))
