"""Load the star mart from combined workbooks, reports or typed deliveries.

Each load returns the inserted row count per table, and raises ``NoMonthlyData`` before
loading anything if its input has no monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.deliveries import build_flow_rows, build_monthly_series
from paytally.conform.layouts import materialise_layouts, find_rejected_files
from paytally.conform.reports import build_report_series
from paytally.conform.rules import BANK_FLOWS, MONTHLY_SHEET
from paytally.conform.workbooks import (
    extract_flow_sheet_rows,
    extract_monthly_sheet_rows,
)
from paytally.marts.mart import require_months
from paytally.marts.star import StarMart
from paytally.operators.networks import find_missing_networks, filter_by_networks
from paytally.operators.selection import first_per_key
from paytally.operators.skew import lookup_join
from paytally.schemas import FLOW_KEY, MONTH_KEY, SHEET_ORDER
from paytally.sources.workbooks import read_workbooks
from paytally.storage.scratch import stage, temporary_stages


@temporary_stages()
def load_star_from_workbooks(
    mart: StarMart, grid: DataFrame, known_banks: DataFrame | None = None
) -> dict[str, int]:
    """Load the grid's combined workbooks; record skipped files and flow rows in ``mart.skipped``."""
    spark = mart.spark
    profiles = [MONTHLY_SHEET, BANK_FLOWS]
    _, layouts = run_concurrently(
        spark, mart.create, lambda: materialise_layouts(grid, profiles)
    )
    months, flows = run_concurrently(
        spark,
        lambda: stage(extract_monthly_sheet_rows(grid, layouts)),
        lambda: stage(extract_flow_sheet_rows(grid, layouts)),
    )

    def load_mart() -> dict[str, int]:
        require_months(months)
        deduplicated_flows = first_per_key(
            filter_by_networks(flows, months), FLOW_KEY, SHEET_ORDER
        )
        return mart.load(
            first_per_key(months, MONTH_KEY, SHEET_ORDER),
            deduplicated_flows,
            known_banks,
        )

    insert_counts, _ = run_concurrently(
        spark, load_mart, lambda: _report_skipped(mart, layouts, months, flows)
    )
    return insert_counts


@temporary_stages()
def load_star_from_folder(
    mart: StarMart, input_root: str, known_banks: DataFrame | None = None
) -> dict[str, int]:
    """Run :func:`load_star_from_workbooks` on the network folders, decoding each file once."""
    grid = stage(read_workbooks(mart.spark, input_root, [MONTHLY_SHEET.role]))
    return load_star_from_workbooks(mart, grid, known_banks)


def _report_skipped(
    mart: StarMart, layouts: DataFrame, months: DataFrame, flows: DataFrame
) -> None:
    rejected_files = find_rejected_files(layouts, {MONTHLY_SHEET.name: months})
    # Bank data is optional, so report unusable bank sheets but not missing ones.
    rejected_sheets = find_rejected_files(layouts, {BANK_FLOWS.name: flows})
    rejected_sheets = rejected_sheets.filter(
        ~F.col("reason").isin("unreadable", "no_sheet")
    )
    unmatched_flows = lookup_join(
        flows, months.select(*MONTH_KEY).distinct(), MONTH_KEY, "left_anti"
    )
    mart.report_skipped(
        rejected_files,
        rejected_sheets.withColumn("reason", F.concat(F.lit("bank_sheet_"), "reason")),
        unmatched_flows.withColumn("reason", F.lit("unknown_month")),
        find_missing_networks(layouts, months, "no_monthly_data"),
    )


@temporary_stages()
def load_star_from_reports(mart: StarMart, pages: DataFrame) -> dict[str, int]:
    """Load report pages, the fallback source. They have no payment type splits or bank data."""
    _, series = run_concurrently(
        mart.spark, mart.create, lambda: stage(build_report_series(pages))
    )
    require_months(series)
    return mart.load(series)


def load_star_from_deliveries(
    mart: StarMart,
    monthly_figures: DataFrame,
    bank_flows: DataFrame | None = None,
    known_banks: DataFrame | None = None,
) -> dict[str, int]:
    """Load typed deliveries, keeping the earliest delivery per key."""
    mart.create()
    require_months(monthly_figures.dropna(subset="month"))
    flows = None if bank_flows is None else build_flow_rows(bank_flows)
    return mart.load(build_monthly_series(monthly_figures), flows, known_banks)
