"""Load yearly and bank workbooks into the flat mart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.layouts import materialise_layouts, find_rejected_files
from paytally.conform.rules import BANK_QUALITY, YEARLY
from paytally.conform.workbooks import extract_quality_rows, extract_yearly_rows
from paytally.functions.calendar import calendar_columns
from paytally.functions.numbers import exact_sum
from paytally.marts.flat import FlatMart
from paytally.marts.mart import require_months
from paytally.operators.networks import find_missing_networks, filter_by_networks
from paytally.operators.selection import first_per_key, union_by_name
from paytally.quality.audit import account_for
from paytally.schemas import MONTH_KEY, SHEET_ORDER
from paytally.sources.workbooks import read_workbooks
from paytally.storage.scratch import stage, temporary_stages
from paytally.storage.tables import InsertCounts, Table


def _insert_into_mart(
    mart: FlatMart, months: DataFrame, banks: DataFrame, audit_run: int | None
) -> dict[str, InsertCounts]:
    require_months(months)
    rows_by_table = {
        mart.monthly: first_per_key(months, MONTH_KEY, SHEET_ORDER).withColumns(
            calendar_columns()
        ),
        mart.banks: filter_by_networks(banks, months),
    }
    first_new_ids = [table.next_id() for table in rows_by_table]
    insert_tasks = (
        partial(table.offer, df, SHEET_ORDER) for table, df in rows_by_table.items()
    )
    counts = run_concurrently(mart.spark, *insert_tasks)
    if audit_run is not None:
        audit_rows = union_by_name(
            map(account_for, rows_by_table.values(), rows_by_table, first_new_ids)
        )
        mart.audit.insert_absent(audit_rows.withColumn("run", F.lit(audit_run)))
    return {table.spec.name: count for table, count in zip(rows_by_table, counts)}


@temporary_stages()
def load_flat(
    mart: FlatMart,
    grid: DataFrame,
    guess_months: bool = False,
    not_banks: Sequence[str] = (),
    acronyms: DataFrame | None = None,
    audit_run: int | None = None,
) -> dict[str, InsertCounts]:
    """Insert the grid's new monthly and bank rows; return input and inserted counts per table.

    Late-arriving months are inserted and restatements are ignored. Unusable files and networks
    without monthly rows are recorded in ``mart.skipped`` and do not block the rest of the load.

    Args:
        guess_months: Parse free-form month labels in files where no known format is selected.
        not_banks: Labels of footer rows to exclude, such as Total.
        acronyms: Rows of network_id and acronym. In that network's files, a header like
            "<acronym> Remitter Banks" identifies the bank name column.
        audit_run: Record audit counts for all input rows in ``mart.audit`` under this run number.

    Raises:
        NoMonthlyData: If no network has monthly rows.
    """
    spark = mart.spark
    profiles = [YEARLY, BANK_QUALITY]
    _, layouts = run_concurrently(
        spark, mart.create, lambda: materialise_layouts(grid, profiles, acronyms)
    )
    months, banks = run_concurrently(
        spark,
        lambda: stage(extract_yearly_rows(grid, layouts, guess_months)),
        lambda: stage(extract_quality_rows(grid, layouts, not_banks=not_banks)),
    )
    counts, _ = run_concurrently(
        spark,
        lambda: _insert_into_mart(mart, months, banks, audit_run),
        lambda: mart.report_skipped(
            find_rejected_files(
                layouts, {YEARLY.name: months, BANK_QUALITY.name: banks}
            ),
            find_missing_networks(layouts, months, "no_monthly_data"),
        ),
    )
    return counts


@temporary_stages()
def load_flat_from_folder(
    mart: FlatMart, input_root: str, **options
) -> dict[str, InsertCounts]:
    """Run :func:`load_flat` on the workbooks in the network folders, decoding each file once."""
    grid = stage(
        read_workbooks(mart.spark, input_root, [YEARLY.role, BANK_QUALITY.role])
    )
    return load_flat(mart, grid, **options)


def load_flat_incremental(mart: FlatMart, input_root: str, **options) -> DataFrame:
    """Incrementally load the folders into the mart and return a summary of the changes.

    For each network and table, the summary has the existing row count (``_first``), the newly
    inserted row count (``_second``) and the total volume.
    """
    first_new_ids = run_concurrently(
        mart.spark, mart.monthly.next_id, mart.banks.next_id
    )
    load_flat_from_folder(mart, input_root, **options)

    def summarise_changes(
        table: Table, first_new_id: int, prefix: str, volume_alias: str
    ) -> DataFrame:
        by_network = table.read().groupBy("network_id")
        return by_network.agg(
            F.count_if(F.col("id") < first_new_id).alias(f"{prefix}_first"),
            F.count_if(F.col("id") >= first_new_id).alias(f"{prefix}_second"),
            exact_sum("volume_mn").alias(volume_alias),
        )

    monthly_summary = summarise_changes(
        mart.monthly, first_new_ids[0], "monthly", "volume_mn"
    )
    bank_summary = summarise_changes(
        mart.banks, first_new_ids[1], "bank", "bank_volume_mn"
    )
    count_columns = ["monthly_first", "monthly_second", "bank_first", "bank_second"]
    summary = monthly_summary.join(bank_summary, "network_id", "left").fillna(
        0, count_columns
    )
    return summary.select("network_id", *count_columns, "volume_mn", "bank_volume_mn")
