"""Data quality checks on deliveries and reconciliation across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.conform import deliveries
from paytally.quality import constraints, reconcile
from paytally.quality.history import rebuild_history_table
from paytally.quality.quarantine import validate_and_route_bank_rows
from paytally.schemas import QUALITY_KEY
from paytally.sources.tables import read_table
from paytally.storage.scratch import create_scratch_folder


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered rows that violate each not-null, unique and foreign key constraint."""
    table_names = ("monthly_figures", "bank_quality", "bank_flows", "stored_banks")
    return constraints.count_delivery_violations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the star load drops because they have no matching month or bank."""
    table_names = ("monthly_figures", "bank_flows")
    return constraints.find_unmatched_rows(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def quarantine_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route bank rows to the accepted or quarantine table and return the quarantined rows."""
    bank_quality = read_table(spark, data_dir, "bank_quality")
    _, quarantine = validate_and_route_bank_rows(
        bank_quality, create_scratch_folder(spark, "screening")
    )
    return quarantine.read().select("row_id", *QUALITY_KEY, "reason")


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each network's monthly series, which distort row-based growth rates."""
    monthly_figures = read_table(spark, data_dir, "monthly_figures")
    return reconcile.missing_months(deliveries.get_published_months(monthly_figures))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each month's metrics with its validity interval."""
    monthly_figures = read_table(spark, data_dir, "monthly_figures")
    return (
        rebuild_history_table(monthly_figures, create_scratch_folder(spark, "history"))
        .read()
        .drop("fy_num")
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's volume covered by the listed banks and the payment types."""
    volume_columns = ["volume_mn", "p2p_vol_mn", "p2m_vol_mn"]
    series = deliveries.build_monthly_series(
        read_table(spark, data_dir, "monthly_figures"), volume_columns
    )
    banks = deliveries.bank_rows(
        read_table(spark, data_dir, "bank_quality"), ["volume_mn"]
    )
    return reconcile.compute_volume_coverage(series, banks)
