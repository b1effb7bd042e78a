"""Person-to-person (P2P) versus person-to-merchant (P2M) payment metrics.

A month's splits are stored in a single row of the series, so neither metric needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.numbers import average_ticket, percent_of
from paytally.schemas import MONTH_KEY, SPLITS


def compute_type_shares(series: DataFrame) -> DataFrame:
    """Compute each type's share of monthly split volume and value, excluding null-volume types."""

    def metric_or_zero(metric_col: str, volume_col: str) -> Column:
        return F.coalesce(
            F.when(F.isnotnull(volume_col), F.col(metric_col)), F.lit(0.0)
        )

    total_volume = sum(
        metric_or_zero(volume_col, volume_col) for volume_col, _ in SPLITS.values()
    )
    total_value = sum(
        metric_or_zero(value_col, volume_col)
        for volume_col, value_col in SPLITS.values()
    )
    type_structs = (
        F.struct(
            F.lit(type_name).alias("type_name"),
            F.col(volume_col).alias("volume_mn"),
            F.col(value_col).alias("value_cr"),
            percent_of(volume_col, total_volume).alias("volume_share_pct"),
            percent_of(value_col, total_value).alias("value_share_pct"),
        )
        for type_name, (volume_col, value_col) in SPLITS.items()
    )
    return series.select(*MONTH_KEY, F.inline(F.array(*type_structs))).dropna(
        subset="volume_mn"
    )


def compute_type_ticket_sizes(series: DataFrame) -> DataFrame:
    """Compute average ticket size per type, in whole rupees, for months with any split volume."""
    has_split = F.coalesce(
        *(volume_col for volume_col, _ in SPLITS.values())
    ).isNotNull()
    ticket_sizes = (
        F.round(average_ticket(value_col, volume_col)).alias(
            f"{type_name.lower()}_ticket_inr"
        )
        for type_name, (volume_col, value_col) in SPLITS.items()
    )
    return series.filter(has_split).select(*MONTH_KEY, *ticket_sizes)
