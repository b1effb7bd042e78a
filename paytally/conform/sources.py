"""Conformed monthly rows from all four source types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.conform.feeds import extract_feed_rows, build_feed_series
from paytally.conform.layouts import materialise_layouts
from paytally.conform.reports import build_report_series
from paytally.conform.rules import MONTHLY_SHEET, YEARLY
from paytally.conform.workbooks import extract_monthly_sheet_rows, extract_yearly_rows
from paytally.operators.selection import first_per_key, union_by_name
from paytally.schemas import MONTH_KEY, MONTHLY_METRICS, SHEET_ORDER


@dataclass(frozen=True)
class MonthlySources:
    """Each source's rows as loaded. Only ``combined`` and ``feed`` can have duplicate months."""

    yearly: DataFrame
    combined: DataFrame
    report: DataFrame
    feed: DataFrame

    @classmethod
    def conform(
        cls, grid: DataFrame, pages: DataFrame, feeds: DataFrame
    ) -> MonthlySources:
        layouts = materialise_layouts(grid, [YEARLY, MONTHLY_SHEET])
        return cls(
            yearly=first_per_key(
                extract_yearly_rows(grid, layouts), MONTH_KEY, SHEET_ORDER
            ),
            combined=extract_monthly_sheet_rows(grid, layouts),
            report=build_report_series(pages),
            feed=extract_feed_rows(feeds),
        )

    def stacked(self) -> DataFrame:
        """Union all sources with a ``source`` column, without deduplicating."""
        rows = union_by_name(
            df.withColumn("source", F.lit(name)) for name, df in vars(self).items()
        )
        month = F.trunc("month", "month").alias("month")
        return rows.select("source", "network_id", month, *MONTHLY_METRICS)

    def series(self) -> dict[str, DataFrame]:
        """Return each source deduplicated to one row per network and month."""
        return {
            **vars(self),
            "combined": first_per_key(self.combined, MONTH_KEY, SHEET_ORDER),
            "feed": build_feed_series(self.feed),
        }
