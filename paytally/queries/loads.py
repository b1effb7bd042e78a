"""Queries that run an end-to-end load into a new mart and report on the stored results."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.deliveries import build_flow_rows, build_monthly_series
from paytally.conform.rules import BANK_QUALITY, YEARLY
from paytally.marts.flat import FlatMart
from paytally.marts.mart import NoMonthlyData
from paytally.marts.star import StarMart
from paytally.operators.selection import union_by_name
from paytally.plans import dashboard, feeds, star_load
from paytally.plans.flat_load import load_flat
from paytally.plans.increments import load_flat_from_deliveries
from paytally.plans.named_files import load_files
from paytally.sources.tables import read_table
from paytally.sources.workbooks import decode_workbooks, file_role
from paytally.storage.scratch import create_scratch_folder, stage, temporary_stages

_FLAT_INPUTS = ("monthly_figures", "bank_quality")
_STAR_INPUTS = ("monthly_figures", "bank_flows", "known_banks")


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _create_scratch_flat_mart(spark: SparkSession) -> FlatMart:
    return FlatMart(spark, create_scratch_folder(spark, "flat"))


def _create_scratch_star_mart(spark: SparkSession) -> StarMart:
    return StarMart(spark, create_scratch_folder(spark, "star"))


def build_flat_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly and bank workbooks into the flat mart and profile it by network."""
    mart = _create_scratch_flat_mart(spark)
    load_flat(mart, read_table(spark, data_dir, "sheet_rows"))
    return mart.profile()


def audit_flat_load(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2025, 8, 15, tzinfo=UTC),
) -> DataFrame:
    """Run three flat mart loads and return the audit table, which accounts for every row per run.

    The first run loads the workbooks modified before ``first_run_at``; the other two load all of them.
    """
    mart, files = _create_scratch_flat_mart(spark), read_table(
        spark, data_dir, "workbook_files"
    )
    files = files.filter(file_role().isin(YEARLY.role, BANK_QUALITY.role))
    is_initial = F.col("modified_at") < first_run_at
    with temporary_stages():
        initial_rows, late_rows = (
            stage(decode_workbooks(files.filter(condition)))
            for condition in (is_initial, ~is_initial)
        )
        all_rows = initial_rows.unionByName(late_rows)
        for run_no, sheet_rows in enumerate([initial_rows, all_rows, all_rows], 1):
            with suppress(NoMonthlyData):
                load_flat(mart, sheet_rows, audit_run=run_no)
    return mart.audit.read()


def export_flat_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries, export the flat mart as CSV, and audit the files by reading them back."""
    mart = _create_scratch_flat_mart(spark)
    output_root = create_scratch_folder(spark, "export")
    load_flat_from_deliveries(mart, *_read_tables(spark, data_dir, *_FLAT_INPUTS))
    statuses = dashboard.export_relations(mart, output_root)
    return dashboard.audit_exports(mart, output_root, statuses)


def build_star_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the combined workbooks into the star mart and return control totals for each table."""
    mart = _create_scratch_star_mart(spark)
    star_load.load_star_from_workbooks(
        mart, *_read_tables(spark, data_dir, "sheet_rows", "known_banks")
    )
    return mart.control_totals()


def build_star_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports into the star mart and return totals by fiscal year."""
    mart = _create_scratch_star_mart(spark)
    star_load.load_star_from_reports(mart, read_table(spark, data_dir, "report_pages"))
    mart.log_profile()
    return mart.fiscal_totals()


def load_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load every workbook and report into the star mart and return each file's status."""
    inputs = _read_tables(
        spark, data_dir, "workbook_files", "report_pages", "known_banks"
    )
    return load_files(_create_scratch_star_mart(spark), *inputs)


def load_marts_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into both marts and reconcile the marts by network."""
    flat_mart = _create_scratch_flat_mart(spark)
    star_mart = _create_scratch_star_mart(spark)
    feed_rows = feeds.load_feeds(
        read_table(spark, data_dir, "feed_files"), flat_mart, star_mart
    )
    return feeds.compare_marts(feed_rows, flat_mart, star_mart)


def rejected_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into both marts and return the networks with no rows loaded, with the reason."""
    flat_mart = _create_scratch_flat_mart(spark)
    with suppress(NoMonthlyData):
        feeds.load_feeds(
            read_table(spark, data_dir, "feed_files"),
            flat_mart,
            _create_scratch_star_mart(spark),
        )
    return flat_mart.rejected_feeds.read()


def register_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both marts, reapply their definitions, and return row counts per relation."""
    flat_mart = _create_scratch_flat_mart(spark)
    star_mart = _create_scratch_star_mart(spark)
    run_concurrently(
        spark,
        lambda: load_flat_from_deliveries(
            flat_mart, *_read_tables(spark, data_dir, *_FLAT_INPUTS)
        ),
        lambda: star_load.load_star_from_deliveries(
            star_mart, *_read_tables(spark, data_dir, *_STAR_INPUTS)
        ),
    )
    return union_by_name(mart.create().row_counts() for mart in (flat_mart, star_mart))


def resume_star_load(
    spark: SparkSession, data_dir: str, stop_at: date = date(2025, 1, 1)
) -> DataFrame:
    """Run a partial star load with only the bank facts before ``stop_at``, then resume it in a new job.

    Returns per-network counts of the facts retained from the first attempt and added on resume.
    """
    monthly_figures, bank_flows, known_banks = _read_tables(
        spark, data_dir, *_STAR_INPUTS
    )
    partial_mart = _create_scratch_star_mart(spark).create()
    series = build_monthly_series(monthly_figures)
    flows = build_flow_rows(bank_flows)
    partial_mart.load_dimensions(series, flows, known_banks)
    partial_mart.load_facts(series, flows.filter(F.col("month") < stop_at))
    first_added_id = partial_mart.tables["fact_bank_performance"].next_id()

    mart = StarMart(spark, partial_mart.root)
    star_load.load_star_from_deliveries(mart, monthly_figures, bank_flows, known_banks)
    mart.verify()

    fact_rows = union_by_name(
        [mart.read("fact_transactions"), mart.read("fact_bank_performance")]
    )
    return fact_rows.groupBy("network_id").agg(
        F.count("txn_id").alias("transaction_rows"),
        F.count_if(F.col("perf_id") < first_added_id).alias("bank_rows_kept"),
        F.count_if(F.col("perf_id") >= first_added_id).alias("bank_rows_added"),
        F.try_sum("remitter_vol").alias("remitter_total"),
    )
