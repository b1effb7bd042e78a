"""Technical declines: lasting trouble, sudden trouble, and whose trouble it is."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.numbers import to_millionths
from paytally.operators.ranking import exact_median
from paytally.operators.series import MONTH_NO, build_month_window
from paytally.operators.skew import transform_by_group_size, lookup_join
from paytally.schemas import REPORT_KEY, NETWORK_BANK_KEY, QUALITY_KEY
from paytally.storage.scratch import stage

BREACH_THRESHOLD_PCT = 1.0


def find_breach_streaks(
    bank_rows: DataFrame,
    threshold_pct: float = BREACH_THRESHOLD_PCT,
    min_months: int = 3,
) -> DataFrame:
    """Find consecutive months where a bank's technical decline rate exceeds ``threshold_pct``."""
    breaches_df = bank_rows.filter(F.col("td_pct") > threshold_pct)
    indexed_df, bank_window = build_month_window(
        breaches_df, NETWORK_BANK_KEY, "report_month"
    )
    # Gaps and islands: month number minus row number is constant within a streak.
    runs_df = indexed_df.withColumn(
        "run", F.col(MONTH_NO) - F.row_number().over(bank_window)
    )
    streaks_df = runs_df.groupBy(*NETWORK_BANK_KEY, "run").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        F.count("*").alias("months"),
        F.max("td_pct").alias("peak_td_pct"),
    )
    latest_month_df = bank_rows.groupBy("network_id").agg(
        F.max("report_month").alias("latest")
    )
    long_streaks_df = lookup_join(
        streaks_df.filter(F.col("months") >= min_months),
        latest_month_df,
        ["network_id"],
    )
    return long_streaks_df.withColumn(
        "ongoing", F.col("last_month") == F.col("latest")
    ).drop("run", "latest")


def find_decline_outliers(
    bank_rows: DataFrame, mad_threshold: int = 5, min_months: int = 12
) -> DataFrame:
    """Find months over ``mad_threshold`` median absolute deviations above the bank's median."""
    bank_window = Window.partitionBy(*NETWORK_BANK_KEY)
    deviation = F.col("rate") - F.col("median")
    stats_df = (
        bank_rows.dropna(subset="td_pct")
        .withColumn("rate", to_millionths("td_pct"))
        .withColumns(
            {
                "months": F.count("*").over(bank_window),
                "median": F.median("rate").over(bank_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(bank_window))
    )
    eligible_df = stats_df.filter(
        (F.col("months") >= min_months) & (F.col("spread") > 0)
    )
    return eligible_df.filter(deviation > mad_threshold * F.col("spread")).select(
        *NETWORK_BANK_KEY,
        "report_month",
        "td_pct",
        (F.col("median") / 1e6).alias("median_td_pct"),
        (F.col("spread") / 1e6).alias("mad"),
    )


def _subtract_effect(effect_col: str) -> Column:
    return F.col("td_pct") - F.col(effect_col)


def _with_bank_levels(df: DataFrame) -> DataFrame:
    bank_level = F.median(_subtract_effect("month_effect")).over(
        Window.partitionBy(*NETWORK_BANK_KEY)
    )
    return df.withColumn("bank_level", bank_level)


def _median_polish_single_shuffle(rates: DataFrame, sweeps: int) -> DataFrame:
    """Run all sweeps after a single shuffle. Each network must fit in one task."""
    fitted_df = rates.repartition("network_id").withColumn("month_effect", F.lit(0.0))
    month_effect = F.median(_subtract_effect("bank_level")).over(
        Window.partitionBy(*REPORT_KEY)
    )
    for _ in range(sweeps):
        fitted_df = _with_bank_levels(fitted_df).withColumn(
            "month_effect", month_effect
        )
    return fitted_df


def _median_polish_distributed(rates: DataFrame, sweeps: int) -> DataFrame:
    """Run median polish on networks of any size, keeping only month effects between sweeps."""
    rates = stage(rates)
    fitted_df = rates.withColumn("month_effect", F.lit(0.0))
    for _ in range(sweeps):
        bank_levels_df = _with_bank_levels(fitted_df).drop("month_effect")
        remainders_df = bank_levels_df.withColumn(
            "remainder", _subtract_effect("bank_level")
        )
        month_effects_df = stage(
            exact_median(remainders_df, REPORT_KEY, "remainder", "month_effect")
        )
        fitted_df = lookup_join(rates, month_effects_df, REPORT_KEY)
    return lookup_join(bank_levels_df, month_effects_df, REPORT_KEY)


def median_polish(bank_rows: DataFrame, sweeps: int = 5) -> DataFrame:
    """Decompose each rate into a bank level, a network-wide month effect and a residual.

    Uses Tukey's median polish: each sweep fits the bank levels and then the month effects with
    exact medians, so one bank's outage is not attributed to the whole network.
    """
    if sweeps < 1:
        raise ValueError("median polish needs at least one sweep")
    fitted_df = transform_by_group_size(
        bank_rows.select(*QUALITY_KEY, "td_pct").dropna(subset="td_pct"),
        ["network_id"],
        direct=partial(_median_polish_single_shuffle, sweeps=sweeps),
        spread=partial(_median_polish_distributed, sweeps=sweeps),
    )
    residual = (_subtract_effect("bank_level") - F.col("month_effect")).alias(
        "residual"
    )
    return fitted_df.select(
        *QUALITY_KEY, "td_pct", "bank_level", "month_effect", residual
    )
