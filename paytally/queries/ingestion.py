"""Queries that ingest and conform workbooks, reports and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.conform import cells, layouts, reports, rules, workbooks
from paytally.conform.feeds import extract_feed_rows
from paytally.conform.sources import MonthlySources
from paytally.operators.headers import holds_a_cell
from paytally.quality.alerts import log_findings
from paytally.quality.reconcile import compare_sources
from paytally.schemas import FILE_KEY
from paytally.sources import feeds
from paytally.sources.tables import read_table
from paytally.sources.workbooks import file_role, describe_input_files


def _read_and_inspect_layouts(
    spark: SparkSession, data_dir: str, *profiles: rules.SheetProfile
) -> tuple[DataFrame, DataFrame]:
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return sheet_rows, layouts.materialise_layouts(sheet_rows, profiles)


def _read_monthly_sources(spark: SparkSession, data_dir: str) -> MonthlySources:
    table_names = ("sheet_rows", "report_pages", "feed_files")
    return MonthlySources.conform(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def select_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's role, load order and, for bank files, the month in the file name."""
    return describe_input_files(read_table(spark, data_dir, "sheet_rows"))


def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet and header row detected for each profile and workbook, if any."""
    layouts_df = layouts.detect_layouts(
        read_table(spark, data_dir, "sheet_rows"), rules.SHEET_PROFILES
    )
    return layouts_df.select("profile", *FILE_KEY, "sheet_idx", "header_row", "problem")


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, non-blank rows below each table's header, with the header attached."""
    sheet_rows, layouts_df = _read_and_inspect_layouts(
        spark, data_dir, *rules.SHEET_PROFILES
    )
    non_blank = sheet_rows.filter(holds_a_cell("cells"))
    rows = layouts.get_rows_below_headers(
        non_blank, layouts.filter_layouts_with_header(layouts_df), "profile", "header"
    )
    return rows.select("profile", *FILE_KEY, "row_idx", "header", "cells")


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header-to-column mappings, including headers that match no rule."""
    layouts_df = layouts.detect_layouts(
        read_table(spark, data_dir, "sheet_rows"), rules.SHEET_PROFILES
    )
    return layouts.summarise_column_mappings(layouts_df)


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the header layouts in use to show schema drift (renamed or reordered columns)."""
    return layouts.summarise_layouts(
        *_read_and_inspect_layouts(spark, data_dir, *rules.SHEET_PROFILES)
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks selected for a load but rejected, each with its first rejection reason."""
    sheet_rows, layouts_df = _read_and_inspect_layouts(
        spark, data_dir, rules.YEARLY, rules.BANK_QUALITY, rules.MONTHLY_SHEET
    )
    valid_rows_by_profile = {
        rules.YEARLY.name: workbooks.extract_yearly_rows(sheet_rows, layouts_df),
        rules.BANK_QUALITY.name: workbooks.extract_quality_rows(sheet_rows, layouts_df),
        rules.MONTHLY_SHEET.name: workbooks.extract_monthly_sheet_rows(
            sheet_rows, layouts_df
        ),
    }
    rejected = layouts.find_rejected_files(layouts_df, valid_rows_by_profile)
    return rejected.select(*FILE_KEY, file_role().alias("role"), "reason", "input_rows")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct cell value as a number, returning null for invalid values."""
    return cells.parse_numeric_cells(read_table(spark, data_dir, "sheet_rows"))


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cell value that parses as a month, with the first matching format."""
    return cells.parse_month_cells(read_table(spark, data_dir, "sheet_rows"))


def guess_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly files' labels that match no format, with the inferred month, if any."""
    labels = workbooks.extract_yearly_labels(
        *_read_and_inspect_layouts(spark, data_dir, rules.YEARLY)
    )
    return workbooks.guess_unparsed_months(labels)


def month_format_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each yearly file's month format and report the data loss from inferring it per folder."""
    labels = workbooks.extract_yearly_labels(
        *_read_and_inspect_layouts(spark, data_dir, rules.YEARLY)
    )
    return workbooks.infer_month_formats(labels)


def conform_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each network's yearly workbooks into a monthly series with calendar and fiscal columns."""
    rows = workbooks.extract_yearly_rows(
        *_read_and_inspect_layouts(spark, data_dir, rules.YEARLY)
    )
    return workbooks.build_yearly_series(rows)


def conform_bank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed volume, approval, decline and reversal rows from the monthly bank workbooks."""
    return workbooks.extract_quality_rows(
        *_read_and_inspect_layouts(spark, data_dir, rules.BANK_QUALITY)
    )


def conform_monthly_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed monthly rows from the combined workbooks."""
    return workbooks.extract_monthly_sheet_rows(
        *_read_and_inspect_layouts(spark, data_dir, rules.MONTHLY_SHEET)
    )


def conform_bank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed remitter and beneficiary rows from the combined workbooks."""
    return workbooks.extract_flow_sheet_rows(
        *_read_and_inspect_layouts(spark, data_dir, rules.BANK_FLOWS)
    )


def report_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed monthly rows from the tables on report pages."""
    return reports.report_table_rows(read_table(spark, data_dir, "report_pages"))


def report_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly records from the text of report pages that have no table."""
    return reports.report_text_rows(read_table(spark, data_dir, "report_pages"))


def conform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping reports into one series per network, keeping each month's first record."""
    return reports.build_report_series(read_table(spark, data_dir, "report_pages"))


def feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the readable feeds into one row per raw field, paired with its header."""
    return feeds.explode_feed_fields(read_table(spark, data_dir, "feed_files"))


def feed_source_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feed row counts and flag each network's selected feed, warning if it has none."""
    validated = feeds.validate_feeds(read_table(spark, data_dir, "feed_files"))
    networks = validated.groupBy("network_id").agg(F.bool_or("chosen").alias("served"))
    log_findings(
        networks.filter(~F.col("served")).drop("served"),
        "networks without a chosen feed",
    )
    return validated


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed monthly rows from each network's selected feed."""
    return extract_feed_rows(read_table(spark, data_dir, "feed_files"))


def union_monthly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly rows from all four source types."""
    return _read_monthly_sources(spark, data_dir).stacked()


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volumes across workbooks, reports and feeds, and flag whether they match."""
    return compare_sources(_read_monthly_sources(spark, data_dir).series())
