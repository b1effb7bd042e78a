"""Approximate aggregates across all networks, using sketches that merge before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.calendar import fiscal_label, fiscal_year
from paytally.operators.selection import union_by_name
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import TableSpec

# 2^14 registers: at most 16 KB per month, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

BANK_SKETCHES = TableSpec(
    "bank_sketches",
    {
        "report_month": "date",
        "deliveries": "bigint",
        "names": "binary",
        "fy_num": "int",
    },
    key=("report_month",),
    period="fy_num",
)


def store_bank_sketches(deliveries: DataFrame, root: str) -> SnapshotTable:
    """Merge the deliveries into the stored HyperLogLog sketch of each month's bank names.

    Replaying a batch double-counts its deliveries but does not affect distinct bank counts.
    """
    table = SnapshotTable(deliveries.sparkSession, BANK_SKETCHES, root)
    batch_df = deliveries.groupBy("report_month").agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("bank_name", _HLL_LG_CONFIG_K).alias("names"),
    )
    merged_df = (
        union_by_name([batch_df, table.read()])
        .groupBy("report_month")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.hll_union_agg("names").alias("names"),
        )
    )
    table.replace(merged_df.withColumn("fy_num", fiscal_year("report_month")))
    return table


def estimate_active_banks(sketches: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct banks per month, per fiscal year and overall."""
    agg_exprs = (
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("banks"),
    )
    periods = {
        "month": F.date_format("report_month", "yyyy-MM"),
        "fiscal_year": fiscal_label("report_month"),
    }
    rollup_dfs = [
        sketches.groupBy(F.lit(level).alias("level"), period.alias("period")).agg(
            *agg_exprs
        )
        for level, period in periods.items()
    ]
    overall_df = sketches.select(
        F.lit("all").alias("level"), F.lit("all").alias("period"), *agg_exprs
    )
    return union_by_name([*rollup_dfs, overall_df])


def estimate_decline_quantiles(bank_rows: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of the business and technical decline rates."""
    rates_df = bank_rows.unpivot(
        "report_month", ["bd_pct", "td_pct"], "measure", "rate"
    ).dropna()
    estimates = F.percentile_approx(
        "rate", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    monthly_df = rates_df.groupBy("report_month", "measure").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    quantiles = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return monthly_df.withColumns(quantiles).drop("estimates")
