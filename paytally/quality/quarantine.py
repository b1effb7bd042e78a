"""Quarantine bank rows with missing keys or invalid metrics so that valid rows can still load."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.rules import MIN_NAME_LENGTH
from paytally.functions.numbers import finite, finite_or_null_sql, to_millionths
from paytally.functions.text import strip_to_null
from paytally.schemas import INPUT_SCHEMAS
from paytally.storage.tables import Table, TableSpec

# Every payment is approved or declined, so the three rates must sum to 100 within this tolerance.
OUTCOME_RATES = ("approved_pct", "bd_pct", "td_pct")
RATE_SUM_TOLERANCE = 1

ACCEPTED = TableSpec(
    "accepted", INPUT_SCHEMAS["bank_quality"], key=("row_id",), period="report_month"
)
QUARANTINE = replace(
    ACCEPTED,
    name="quarantine",
    columns={**ACCEPTED.columns, "reason": "string"},
    verbatim=True,
)


def rejection_reason() -> Column:
    """Return the first validation rule that a bank row fails, or null. Missing rates are allowed."""
    rates = [finite(rate) for rate in (*OUTCOME_RATES, "reversal_success_pct")]
    rate_sum_error = (
        sum(to_millionths(finite_or_null_sql(rate)) for rate in OUTCOME_RATES) / 1e6
        - 100
    )
    volume = finite("volume_mn")
    return (
        F.when(strip_to_null("bank_name", MIN_NAME_LENGTH).isNull(), "no_name")
        .when(F.isnull("report_month"), "no_month")
        .when(volume.isNull() | (volume < 0), "bad_volume")
        .when((F.least(*rates) < 0) | (F.greatest(*rates) > 100), "rate_range")
        .when(F.abs(rate_sum_error) > RATE_SUM_TOLERANCE, "rate_sum")
    )


def validate_and_route_bank_rows(
    bank_quality: DataFrame, root: str
) -> tuple[Table, Table]:
    """Insert each new row_id into the accepted or quarantine table, and return both tables."""
    spark = bank_quality.sparkSession
    accepted = Table(spark, ACCEPTED, root)
    quarantine = Table(spark, QUARANTINE, root)
    validated = bank_quality.distinct().withColumn("reason", rejection_reason())
    run_concurrently(
        spark,
        lambda: accepted.insert_absent(validated.filter(F.isnull("reason"))),
        lambda: quarantine.insert_absent(validated.filter(F.isnotnull("reason"))),
    )
    return accepted, quarantine
