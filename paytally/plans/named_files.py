"""Load user-specified files into the star mart, regardless of their folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.layouts import materialise_layouts
from paytally.conform.reports import RECORD_ORDER, extract_report_records
from paytally.conform.rules import BANK_FLOWS, MONTHLY_SHEET
from paytally.conform.workbooks import (
    extract_flow_sheet_rows,
    extract_monthly_sheet_rows,
)
from paytally.marts.star import StarMart
from paytally.operators.selection import first_per_key, union_by_name
from paytally.operators.skew import lookup_join
from paytally.schemas import FILE_KEY, FLOW_KEY, INPUT_SCHEMAS, MONTH_KEY, SHEET_ORDER
from paytally.sources.decoding import UNREADABLE
from paytally.sources.files import has_suffix, read_named_files
from paytally.sources.workbooks import WORKBOOK_SUFFIXES, decode_workbooks
from paytally.storage.scratch import stage
from paytally.storage.tables import no_rows

REPORT_SUFFIXES = (".pdf",)

_ANY_MONTHLY_SHEET = replace(MONTHLY_SHEET, role=None)
_ANY_FLOW_SHEET = replace(BANK_FLOWS, role=None)
_SOURCE_FILE_KEY = ("source", *FILE_KEY)


def _with_source(source: str, df: DataFrame) -> DataFrame:
    return df.withColumn("source", F.lit(source))


def _is_supported() -> Column:
    is_workbook = F.col("source") == "workbook"
    return F.when(is_workbook, has_suffix(WORKBOOK_SUFFIXES)).otherwise(
        has_suffix(REPORT_SUFFIXES)
    )


def _get_file_outcomes(
    files: DataFrame, unreadable: DataFrame, months: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return each file's load status and row counts, computed independently of other files."""
    file_months = months.select(*_SOURCE_FILE_KEY, "month").distinct()
    file_flows = flows.select(*_SOURCE_FILE_KEY, "month", "bank_name").distinct()
    rows_by_metric = {
        "errors": unreadable,
        "months": file_months,
        "bank_rows": lookup_join(
            file_flows, file_months, file_months.columns, "left_semi"
        ),
    }
    flagged_dfs = (
        df.select(*_SOURCE_FILE_KEY, F.lit(True).alias(name))
        for name, df in rows_by_metric.items()
    )
    count_exprs = (F.count(name).alias(name) for name in rows_by_metric)
    status = (
        F.when(~_is_supported(), "unsupported")
        .when(F.col("errors") > 0, UNREADABLE)
        .when(F.col("months") == 0, "no_monthly_data")
        .otherwise("loaded")
    )
    file_counts = (
        union_by_name([files, *flagged_dfs])
        .groupBy(*_SOURCE_FILE_KEY)
        .agg(*count_exprs)
    )
    return file_counts.select(
        *_SOURCE_FILE_KEY, status.alias("status"), "months", "bank_rows"
    )


def load_files(
    mart: StarMart,
    workbooks: DataFrame,
    pages: DataFrame,
    known_banks: DataFrame | None = None,
) -> DataFrame:
    """Load raw workbooks and report pages, and return each file's outcome.

    Rejected files are recorded in ``mart.skipped``. If loaded files share a key, the row from the
    first path is kept. Pages may have an ``error`` column that marks unreadable reports.
    """
    spark = mart.spark
    supported = workbooks.filter(has_suffix(WORKBOOK_SUFFIXES))
    _, grid = run_concurrently(
        spark, mart.create, lambda: stage(decode_workbooks(supported))
    )
    layouts = materialise_layouts(grid, [_ANY_MONTHLY_SHEET, _ANY_FLOW_SHEET])
    sheet_months = _with_source(
        "workbook", extract_monthly_sheet_rows(grid, layouts, _ANY_MONTHLY_SHEET)
    )
    report_months = _with_source(
        "report", extract_report_records(pages.filter(has_suffix(REPORT_SUFFIXES)))
    )
    months, flows = run_concurrently(
        spark,
        lambda: stage(union_by_name([sheet_months, report_months])),
        lambda: stage(
            _with_source(
                "workbook", extract_flow_sheet_rows(grid, layouts, _ANY_FLOW_SHEET)
            )
        ),
    )

    files = union_by_name(
        [_with_source("workbook", workbooks), _with_source("report", pages)]
    ).select(*_SOURCE_FILE_KEY)
    unreadable = union_by_name(
        [_with_source("workbook", grid), _with_source("report", pages)]
    ).dropna(subset="error")
    loaded_flows = lookup_join(
        flows,
        months.select(*_SOURCE_FILE_KEY).distinct(),
        _SOURCE_FILE_KEY,
        "left_semi",
    )

    def report_outcomes() -> DataFrame:
        outcomes = stage(_get_file_outcomes(files, unreadable, months, flows))
        rejected_files = outcomes.filter(F.col("status") != "loaded")
        mart.report_skipped(rejected_files.withColumnRenamed("status", "reason"))
        return outcomes

    series = first_per_key(months, MONTH_KEY, RECORD_ORDER)
    deduplicated_flows = first_per_key(loaded_flows, FLOW_KEY, SHEET_ORDER)
    outcomes, _ = run_concurrently(
        spark,
        report_outcomes,
        lambda: mart.load(series, deduplicated_flows, known_banks),
    )
    return outcomes


def load_named_files(
    mart: StarMart,
    input_root: str,
    names: Sequence[str],
    known_banks: DataFrame | None = None,
    report_pages: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`load_files` on ``<network_id>/<path>`` files, detecting the format by suffix.

    Reports are read from the extracted ``report_pages``; a report with no pages is unreadable.
    """
    files = stage(read_named_files(mart.spark, input_root, names))
    is_report = has_suffix(REPORT_SUFFIXES)
    if report_pages is None:
        report_pages = no_rows(mart.spark, INPUT_SCHEMAS["report_pages"])
    pages = (
        files.filter(is_report)
        .select(*FILE_KEY)
        .join(report_pages, list(FILE_KEY), "left")
    )
    pages = stage(pages.withColumn("error", F.when(F.isnull("page_no"), UNREADABLE)))
    return load_files(mart, files.filter(~is_report), pages, known_banks)
