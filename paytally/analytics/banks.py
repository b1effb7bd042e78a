"""Per-bank growth and reliability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.calendar import fiscal_year
from paytally.functions.numbers import exact_sum, growth_pct, to_millionths
from paytally.operators.series import lag_months, build_month_window
from paytally.schemas import NETWORK_BANK_KEY


def _volume_weighted(rate_col: str) -> Column:
    weight = F.when(
        (F.col("volume_mn") > 0) & F.isnotnull(rate_col), F.col("volume_mn")
    )
    return (F.sum(weight * F.col(rate_col)) / F.sum(weight)).alias(rate_col)


def get_approval_and_decline_rates(bank_rows: DataFrame) -> DataFrame:
    """Return each bank's approval and business decline rates, weighted by positive volumes."""
    weighted_df = bank_rows.withColumn(
        "volume_mn", F.when(F.col("volume_mn") > 0, F.col("volume_mn"))
    )
    return weighted_df.groupBy(*NETWORK_BANK_KEY).agg(
        F.count("*").alias("months"),
        exact_sum("volume_mn").alias("volume_mn"),
        _volume_weighted("approved_pct"),
        _volume_weighted("bd_pct"),
    )


def growth_momentum(bank_rows: DataFrame) -> DataFrame:
    """Compute each bank's MoM and YoY growth and three-month rolling average by calendar month."""
    indexed_df, bank_window = build_month_window(
        bank_rows, NETWORK_BANK_KEY, "report_month"
    )
    rolling_avg = (
        F.avg(to_millionths("volume_mn")).over(bank_window.rangeBetween(-2, 0)) / 1e6
    )
    return indexed_df.select(
        *NETWORK_BANK_KEY,
        "report_month",
        "volume_mn",
        growth_pct("volume_mn", lag_months("volume_mn", 1, bank_window)).alias(
            "mom_growth_pct"
        ),
        growth_pct("volume_mn", lag_months("volume_mn", 12, bank_window)).alias(
            "yoy_growth_pct"
        ),
        rolling_avg.alias("vol_3m_avg"),
    )


def build_bank_scorecard(bank_rows: DataFrame, flow_rows: DataFrame) -> DataFrame:
    """Join each bank's reliability metrics with its sent and received totals per fiscal year."""
    quality_df = bank_rows.groupBy(
        *NETWORK_BANK_KEY, fiscal_year("report_month").alias("fy_num")
    ).agg(
        F.count("*").alias("quality_months"),
        exact_sum("volume_mn").alias("volume_mn"),
        _volume_weighted("td_pct"),
    )
    flows_df = flow_rows.groupBy(
        *NETWORK_BANK_KEY, fiscal_year("month").alias("fy_num")
    ).agg(
        F.count("*").alias("flow_months"),
        exact_sum("remitter_val_cr").alias("remitter_val_cr"),
        exact_sum("ben_val_cr").alias("ben_val_cr"),
    )
    count_cols = ["quality_months", "flow_months"]
    joined_df = quality_df.join(flows_df, [*NETWORK_BANK_KEY, "fy_num"], "full").fillna(
        0, count_cols
    )
    return joined_df.select(
        *NETWORK_BANK_KEY,
        "fy_num",
        *count_cols,
        "volume_mn",
        "td_pct",
        "remitter_val_cr",
        "ben_val_cr",
        F.try_divide("ben_val_cr", "remitter_val_cr").alias("inflow_ratio"),
    )
