"""Parse each distinct cell value to validate the parsers against real workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.months import first_form, parse_month
from paytally.functions.numbers import parse_number, whole
from paytally.operators.selection import with_non_null_keys


def _count_cell_values(sheet_rows: DataFrame) -> DataFrame:
    cells_df = sheet_rows.select(F.explode("cells").alias("cell")).dropna()
    return cells_df.groupBy("cell").agg(F.count("*").alias("occurrences"))


def parse_numeric_cells(sheet_rows: DataFrame) -> DataFrame:
    """Parse each distinct cell value as a number, integer, percentage and rupee amount."""
    return _count_cell_values(sheet_rows).select(
        "*",
        parse_number("cell").alias("number"),
        whole(F.col("number")).alias("whole"),
        parse_number("cell", "%").alias("percent_number"),
        parse_number("cell", "₹").alias("rupee_number"),
    )


def parse_month_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return each distinct month label with its matched format and parsed month."""
    labels_df = with_non_null_keys(
        _count_cell_values(sheet_rows), month=parse_month("cell")
    )
    return labels_df.select(
        "cell", "occurrences", first_form("cell").alias("form"), "month"
    )
