"""Extract monthly rows from the tables and text of report pages.

Each page is parsed independently, so there is no shuffle until deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.conform.rules import REPORT_FORMATS, REPORT_TABLE
from paytally.functions.months import (
    SHORT_NAMES,
    make_month_start,
    month_number,
    parse_month,
)
from paytally.functions.numbers import parse_numeric
from paytally.functions.text import SPACE_PATTERN
from paytally.operators.headers import get_cell, holds_a_cell
from paytally.operators.selection import (
    first_per_key,
    with_non_null_keys,
    union_by_name,
)
from paytally.schemas import FILE_KEY, MONTH_KEY, TOTAL_METRICS

PAGE_KEY = (*FILE_KEY, "page_no")
RECORD_ORDER = ("path", "page_no", "table_idx", "row_idx")

# Matches month, live bank count, volume and value: "Apr-23  414  8,863.26  14,15,504.71".
_SEPARATOR_PATTERN = f"{SPACE_PATTERN}++"
_DECIMAL_PATTERN = r"([\d,]++(?:\.\d*+)?)"
_TEXT_RECORD_PATTERN = (
    rf"({'|'.join(SHORT_NAMES)})[-–](\d{{4}}|\d{{2}})"
    rf"{_SEPARATOR_PATTERN}([\d,]++){_SEPARATOR_PATTERN}{_DECIMAL_PATTERN}{_SEPARATOR_PATTERN}{_DECIMAL_PATTERN}"
)


def report_table_rows(pages: DataFrame) -> DataFrame:
    """Extract rows with a valid month, using each table's first non-blank row as its header."""
    primary_fmt, fallback_fmt = REPORT_FORMATS

    def row_month(row: Column | str, fmt: str) -> Column:
        return parse_month(get_cell("month", row), [fmt])

    tables = pages.select(*PAGE_KEY, F.posexplode("tables").alias("table_idx", "table"))
    header = F.get(F.filter("table", holds_a_cell), 0)
    tables = (
        tables.withColumn("columns", REPORT_TABLE.map_header(header))
        .withColumns(REPORT_TABLE.positions("columns"))
        .withColumn(
            "is_usual",
            F.exists("table", lambda row: row_month(row, primary_fmt).isNotNull()),
        )
    )
    # The header row needs no separate filter because its month cell parses to null.
    rows = tables.select("*", F.posexplode("table").alias("row_idx", "cells"))
    primary_month = F.when(F.col("is_usual"), row_month("cells", primary_fmt))
    valid_rows = with_non_null_keys(
        rows, month=primary_month.otherwise(row_month("cells", fallback_fmt))
    )
    return valid_rows.select(
        *PAGE_KEY, "table_idx", "row_idx", "month", *REPORT_TABLE.parse_figures()
    )


def report_text_rows(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Extract records from the text of pages without tables, numbered by ``match_no``.

    ``strict`` keeps only months formatted like Apr-23, rejecting en dashes and four-digit years.
    """
    matches = F.regexp_extract_all("text", F.lit(_TEXT_RECORD_PATTERN), 0)
    records = pages.filter(F.col("tables").isNull() | (F.size("tables") == 0)).select(
        *PAGE_KEY, F.posexplode(matches).alias("position", "record")
    )
    if strict:
        records = records.filter(F.col("record").rlike(r"^...-\d\d\D"))
    month_name, year, *metrics = (
        F.regexp_extract("record", _TEXT_RECORD_PATTERN, i) for i in range(1, 6)
    )
    return records.select(
        *PAGE_KEY,
        (F.col("position") + 1).alias("match_no"),
        make_month_start(year, month_number(month_name)).alias("month"),
        *(
            parse_numeric(text, data_type).alias(column)
            for text, (column, data_type) in zip(metrics, TOTAL_METRICS.items())
        ),
    )


def extract_report_records(pages: DataFrame) -> DataFrame:
    """Union table and text rows, tagged by ``origin``. ``RECORD_ORDER`` defines their order."""
    table_rows = report_table_rows(pages).withColumn("origin", F.lit("table"))
    text_rows = (
        report_text_rows(pages)
        .dropna(subset="month")
        .withColumn("origin", F.lit("text"))
    )
    return union_by_name(
        [table_rows, text_rows.withColumnRenamed("match_no", "row_idx")]
    )


def build_report_series(pages: DataFrame) -> DataFrame:
    """Return the first record per network and month from the ``.pdf`` reports."""
    records = extract_report_records(pages.filter(F.col("path").endswith(".pdf")))
    deduplicated = first_per_key(records, MONTH_KEY, RECORD_ORDER)
    return deduplicated.select(*MONTH_KEY, *TOTAL_METRICS, "path", "page_no", "origin")
