"""Reconcile metrics across sources and detect missing months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.numbers import exact_sum, percent_of
from paytally.operators.selection import union_by_name
from paytally.operators.series import MONTH_NO, build_month_window
from paytally.schemas import MONTH_KEY


def compare_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each month's volume per source, and whether the non-null volumes agree."""
    volume_columns = {name: f"{name}_mn" for name in sources}
    combined = union_by_name(
        series.select(*MONTH_KEY, F.col("volume_mn").alias(volume_columns[name]))
        for name, series in sources.items()
    )
    months = combined.groupBy(*MONTH_KEY).agg(
        *(F.max(name).alias(name) for name in volume_columns.values())
    )
    volumes = F.array(*volume_columns.values())
    status = (
        F.when(F.col("sources") < 2, "unchecked")
        .when(F.array_min(volumes) == F.array_max(volumes), "agree")
        .otherwise("differ")
    )
    return months.withColumn("sources", F.size(F.array_compact(volumes))).withColumn(
        "status", status
    )


def compute_volume_coverage(series: DataFrame, bank_rows: DataFrame) -> DataFrame:
    """Compute the percentage of monthly volume covered by listed banks and by the P2P/P2M split."""
    bank_totals = bank_rows.groupBy(
        "network_id", F.col("report_month").alias("month")
    ).agg(F.count("*").alias("banks"), exact_sum("volume_mn").alias("bank_volume_mn"))
    split_volume = F.col("p2p_vol_mn") + F.col("p2m_vol_mn")
    return series.join(bank_totals, list(MONTH_KEY), "full").select(
        *MONTH_KEY,
        "volume_mn",
        F.coalesce("banks", F.lit(0)).alias("banks"),
        "bank_volume_mn",
        percent_of("bank_volume_mn", "volume_mn").alias("bank_coverage_pct"),
        percent_of(split_volume, "volume_mn").alias("split_coverage_pct"),
    )


def missing_months(months: DataFrame) -> DataFrame:
    """Return each range of missing months within a series. Expects distinct network months."""
    df, window = build_month_window(months, ["network_id"], "month")
    gap_length = F.col(MONTH_NO) - F.lag(MONTH_NO).over(window) - 1
    gaps = df.withColumn("months_missing", gap_length).filter(
        F.col("months_missing") > 0
    )
    return gaps.select(
        "network_id",
        F.add_months("month", -F.col("months_missing")).alias("first_missing"),
        F.add_months("month", -1).alias("last_missing"),
        "months_missing",
    )
