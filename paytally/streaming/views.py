"""Streaming jobs that incrementally maintain the dashboard's materialized views.

Each micro-batch recomputes and writes only the affected rows, reusing the batch views' SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.conform.deliveries import (
    build_latest_bank_rows,
    clean_monthly_deliveries,
    build_monthly_series,
)
from paytally.functions.calendar import calendar_columns, fiscal_year
from paytally.marts.flat import MONTHLY
from paytally.marts.flat_views import fy_summary, growth_momentum, market_share
from paytally.operators.networks import filter_by_networks
from paytally.operators.selection import filter_latest_period, deduplicate_with_existing
from paytally.schemas import (
    ARRIVAL_ORDER,
    REPORT_KEY,
    NETWORK_BANK_KEY,
    MONTH_KEY,
    QUALITY_KEY,
)
from paytally.storage.scratch import stage
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import Table, TableSpec
from paytally.streaming.job import StreamJob

FY_SUMMARY = TableSpec(
    "fy_summary",
    {
        "network_id": "bigint",
        "fy": "string",
        "fy_num": "int",
        "total_vol_mn": "double",
        "total_val_cr": "double",
        "avg_ticket_inr": "double",
        "peak_banks_live": "int",
    },
    key=("network_id", "fy_num"),
    period="fy_num",
)

GROWTH = TableSpec(
    "growth_momentum",
    {
        "network_id": "bigint",
        "month": "date",
        "volume_mn": "double",
        "mom_growth_pct": "double",
        "yoy_growth_pct": "double",
        "vol_3m_avg": "double",
        "fy_num": "int",
    },
    key=MONTH_KEY,
    period="fy_num",
)

MARKET_SHARE = TableSpec(
    "bank_market_share",
    {
        "network_id": "bigint",
        "bank_name": "string",
        "report_month": "date",
        "volume_mn": "double",
        "vol_share_pct": "double",
        "rank": "int",
    },
    key=NETWORK_BANK_KEY,
    period="report_month",
)


def _merge_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return existing rows for the incoming networks, plus rows with new keys flagged ``is_new``."""
    incoming_df = stage(incoming_df)
    # Files are sorted by network, so this range filter skips most of the scan for a small batch.
    min_network_id, max_network_id = incoming_df.agg(
        F.min("network_id"), F.max("network_id")
    ).first()
    pruned_df = existing_df.filter(
        F.col("network_id").between(min_network_id, max_network_id)
    ).select(*incoming_df.columns)
    return deduplicate_with_existing(
        filter_by_networks(pruned_df, incoming_df), incoming_df, key_columns
    )


class LiveFySummary(StreamJob):
    """Maintains the fiscal-year summary from a ``monthly_figures`` stream."""

    name = "fy-summary"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.monthly = Table(spark, MONTHLY, root)
        self.summary = SnapshotTable(spark, FY_SUMMARY, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        monthly_df = clean_monthly_deliveries(batch).withColumns(calendar_columns())
        self.monthly.insert_absent(monthly_df, ARRIVAL_ORDER)
        # Recompute every year in the batch: a previous attempt may have failed after the insert.
        summary_keys_df = stage(monthly_df.select(*FY_SUMMARY.key).distinct())
        affected_df = self.monthly.matching(
            summary_keys_df, MONTHLY.periods_of(summary_keys_df)
        )
        self.summary.upsert(fy_summary(affected_df, ordered=False))

    def result(self) -> DataFrame:
        return self.summary.read()


class LiveGrowth(StreamJob):
    """Maintains growth rates from a ``monthly_figures`` stream."""

    name = "growth"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.growth = SnapshotTable(spark, GROWTH, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = build_monthly_series(batch, ["volume_mn"])
        series_df = _merge_new_rows(self.growth.read(), incoming_df, MONTH_KEY)
        # A new month changes the window results for later rows; earlier rows are unaffected.
        first_new_month_df = (
            series_df.filter("is_new")
            .groupBy("network_id")
            .agg(F.min("month").alias("first_new"))
        )
        growth_df = growth_momentum(
            series_df.withColumn("value_cr", F.lit(None)), ordered=False
        )
        updates_df = growth_df.join(first_new_month_df, "network_id").filter(
            F.col("month") >= F.col("first_new")
        )
        self.growth.upsert(updates_df.withColumn("fy_num", fiscal_year("month")))

    def result(self) -> DataFrame:
        return self.growth.read().drop("fy_num")


class LiveMarketShare(StreamJob):
    """Maintains each network's latest bank ranking from a ``bank_quality`` stream.

    The latest month never decreases, so the current ranking is the only state required.
    """

    name = "market-share"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ranking = SnapshotTable(spark, MARKET_SHARE, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = build_latest_bank_rows(batch, ["volume_mn"])
        candidates_df = stage(
            _merge_new_rows(self.ranking.read(), incoming_df, QUALITY_KEY)
        )
        latest_df = filter_latest_period(candidates_df, ["network_id"], "report_month")
        self.ranking.replace_groups(
            market_share(latest_df), candidates_df.select(*REPORT_KEY).distinct()
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
