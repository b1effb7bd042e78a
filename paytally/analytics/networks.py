"""Network-level KPIs, growth, seasonality and geographic expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.calendar import fiscal_year
from paytally.functions.numbers import average_ticket, exact_sum, growth_pct, percent_of
from paytally.functions.text import strip_to_null
from paytally.operators.selection import first_per_key
from paytally.operators.series import MONTH_NO, lag_months, build_month_window
from paytally.schemas import MONTH_KEY


def compute_network_kpis(series: DataFrame) -> DataFrame:
    """Compute each network's all-time volume, value and ticket size, and latest live bank count."""
    totals_df = series.groupBy("network_id").agg(
        F.count("*").alias("months"),
        F.max("month").alias("latest_month"),
        exact_sum("volume_mn").alias("total_vol_mn"),
        exact_sum("value_cr").alias("total_val_cr"),
        F.max_by("banks_live", "month").alias("banks_live"),
    )
    avg_ticket = average_ticket("total_val_cr", "total_vol_mn").alias("avg_ticket_inr")
    return totals_df.select(
        *totals_df.drop("banks_live").columns, avg_ticket, "banks_live"
    )


def compute_yoy_growth(series: DataFrame) -> DataFrame:
    """Compute year-over-year growth, with no fallback if the prior-year month is missing."""
    indexed_df, network_window = build_month_window(series, ["network_id"], "month")
    return indexed_df.select(
        *MONTH_KEY,
        "volume_mn",
        "value_cr",
        growth_pct("volume_mn", lag_months("volume_mn", 12, network_window)).alias(
            "volume_yoy_pct"
        ),
        growth_pct("value_cr", lag_months("value_cr", 12, network_window)).alias(
            "value_yoy_pct"
        ),
    )


def compute_fiscal_ytd(series: DataFrame) -> DataFrame:
    """Compute fiscal year-to-date totals and compare volume with the same prior-year period."""
    # Partitioning by network first lets both windows share one shuffle.
    indexed_df, network_window = build_month_window(
        series.repartition("network_id"), ["network_id"], "month"
    )
    ytd_window = Window.partitionBy("network_id", "fy_num").orderBy(MONTH_NO)
    ytd_df = indexed_df.withColumn("fy_num", fiscal_year("month")).select(
        *MONTH_KEY,
        MONTH_NO,
        "fy_num",
        F.count("*").over(ytd_window).alias("ytd_months"),
        exact_sum("volume_mn", over=ytd_window).alias("ytd_vol_mn"),
        exact_sum("value_cr", over=ytd_window).alias("ytd_val_cr"),
    )
    return (
        ytd_df.withColumn(
            "prior_ytd_vol_mn", lag_months("ytd_vol_mn", 12, network_window)
        )
        .withColumn("ytd_index", percent_of("ytd_vol_mn", "prior_ytd_vol_mn"))
        .drop(MONTH_NO)
    )


def compute_seasonal_index(series: DataFrame) -> DataFrame:
    """Average each calendar month's volume as a percentage of the centred 12-month average."""
    indexed_df, network_window = build_month_window(
        series.filter(F.col("volume_mn") > 0), ["network_id"], "month"
    )
    window_13m = network_window.rangeBetween(-6, 6)
    window_11m = network_window.rangeBetween(-5, 5)
    # The two outermost months fall in only one window frame, so they get half weight.
    trend = (
        F.sum("volume_mn").over(window_13m) + F.sum("volume_mn").over(window_11m)
    ) / 24
    ratio = F.when(F.count("*").over(window_13m) == 13, percent_of("volume_mn", trend))
    ratios_df = indexed_df.withColumn("ratio", ratio).dropna(subset="ratio")
    return ratios_df.groupBy("network_id", F.month("month").alias("month_num")).agg(
        F.count("*").alias("years"), F.avg("ratio").alias("seasonal_index")
    )


def build_expansion_timeline(go_live: DataFrame) -> DataFrame:
    """Count countries by the year and status of their first launch, with a running total."""
    launches_df = go_live.select(
        "network_id",
        F.lower(strip_to_null("country")).alias("country"),
        "go_live_date",
        F.coalesce(F.lower(strip_to_null("status")), F.lit("unknown")).alias("status"),
    ).dropna()
    first_launches_df = first_per_key(
        launches_df, ["network_id", "country"], ["go_live_date", "status"]
    )
    yearly_df = first_launches_df.groupBy(
        "network_id", "status", F.year("go_live_date").alias("year")
    ).agg(F.count("*").alias("countries"))
    cumulative_window = Window.partitionBy("network_id", "status").orderBy("year")
    return yearly_df.withColumn(
        "running_countries", F.sum("countries").over(cumulative_window)
    )
