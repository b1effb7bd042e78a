"""Dashboard views and network-level metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics import networks, payment_types
from paytally.conform.deliveries import build_monthly_series
from paytally.marts import flat_views
from paytally.schemas import SPLIT_METRICS, TOTAL_METRICS
from paytally.sources.tables import read_table

_AMOUNTS = ("volume_mn", "value_cr")


def _read_monthly_series(
    spark: SparkSession, data_dir: str, figures: Iterable[str]
) -> DataFrame:
    return build_monthly_series(read_table(spark, data_dir, "monthly_figures"), figures)


def first_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's base series: the earliest delivery for each network and month."""
    return build_monthly_series(read_table(spark, data_dir, "monthly_figures"))


def fy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, value, average ticket and peak live banks by network and fiscal year."""
    return flat_views.fy_summary(_read_monthly_series(spark, data_dir, TOTAL_METRICS))


def growth_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth at lags of one and twelve rows and a three-row moving average per series."""
    return flat_views.growth_momentum(_read_monthly_series(spark, data_dir, _AMOUNTS))


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's all-time volume, value and ticket size, and current live bank count."""
    return networks.compute_network_kpis(
        _read_monthly_series(spark, data_dir, TOTAL_METRICS)
    )


def yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth by calendar month, handling gaps in the series."""
    return networks.compute_yoy_growth(_read_monthly_series(spark, data_dir, _AMOUNTS))


def fiscal_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal year-to-date volume and value, compared with the previous year."""
    return networks.compute_fiscal_ytd(_read_monthly_series(spark, data_dir, _AMOUNTS))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's seasonal index relative to the network's trend."""
    return networks.compute_seasonal_index(
        _read_monthly_series(spark, data_dir, ["volume_mn"])
    )


def payment_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly P2P and P2M shares of volume and value."""
    return payment_types.compute_type_shares(
        _read_monthly_series(spark, data_dir, SPLIT_METRICS)
    )


def ticket_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average P2P and P2M ticket sizes as separate columns."""
    return payment_types.compute_type_ticket_sizes(
        _read_monthly_series(spark, data_dir, SPLIT_METRICS)
    )


def expansion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count countries going live per network, status and year, with a running total."""
    return networks.build_expansion_timeline(read_table(spark, data_dir, "go_live"))
