"""Clean and deduplicate typed deliveries, which may be repeated, restated, late or have dirty keys.

Cleaning truncates dates to the first of the month, trims bank names and replaces NaN and infinite
values with null. Deduplication keeps the earliest arrival for each key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally import schemas
from paytally.conform.rules import MIN_NAME_LENGTH
from paytally.functions.numbers import finite
from paytally.functions.text import strip
from paytally.operators.selection import first_per_key, filter_latest_period
from paytally.schemas import ARRIVAL_ORDER


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Normalise months, bank names and non-finite values in any delivery table."""
    cleaned_cols = {
        name: finite(name) for name, dtype in deliveries.dtypes if dtype == "double"
    }
    for month_col in {"month", "report_month"} & set(deliveries.columns):
        cleaned_cols[month_col] = F.trunc(month_col, "month")
    if "bank_name" in deliveries.columns:
        cleaned_cols["bank_name"] = strip("bank_name")
    return deliveries.withColumns(cleaned_cols)


def _drop_null_months(deliveries: DataFrame, month_col: str) -> DataFrame:
    return deliveries.filter(F.col(month_col).isNotNull())


def _filter_valid_names(deliveries: DataFrame, min_length: int) -> DataFrame:
    return deliveries.filter(F.length("bank_name") >= min_length)


def _deduplicate_by_arrival(
    df: DataFrame, key_cols: Sequence[str], metric_cols: Iterable[str]
) -> DataFrame:
    deduplicated_df = first_per_key(
        df.select(*key_cols, *ARRIVAL_ORDER, *metric_cols), key_cols, ARRIVAL_ORDER
    )
    return deduplicated_df.drop(*ARRIVAL_ORDER)


def clean_monthly_deliveries(monthly_figures: DataFrame) -> DataFrame:
    """Return cleaned deliveries with a non-null month."""
    return clean_deliveries(_drop_null_months(monthly_figures, "month"))


def clean_quality_deliveries(
    bank_quality: DataFrame, keep_undated: bool = False
) -> DataFrame:
    """Return cleaned deliveries with a valid bank name and, unless ``keep_undated``, a month."""
    df = (
        bank_quality
        if keep_undated
        else _drop_null_months(bank_quality, "report_month")
    )
    return _filter_valid_names(clean_deliveries(df), MIN_NAME_LENGTH)


def clean_flow_deliveries(bank_flows: DataFrame, min_name_length: int = 1) -> DataFrame:
    """Return cleaned deliveries with a non-null month and a valid bank name."""
    return _filter_valid_names(
        clean_deliveries(_drop_null_months(bank_flows, "month")), min_name_length
    )


def get_published_months(monthly_figures: DataFrame) -> DataFrame:
    """Return the distinct (network, month) pairs."""
    return clean_monthly_deliveries(
        monthly_figures.select(*schemas.MONTH_KEY)
    ).distinct()


def build_monthly_series(
    monthly_figures: DataFrame,
    metric_cols: Iterable[str] = tuple(schemas.MONTHLY_METRICS),
) -> DataFrame:
    """Return one row per network and month. Only the requested metrics are read and shuffled."""
    return _deduplicate_by_arrival(
        clean_monthly_deliveries(monthly_figures), schemas.MONTH_KEY, metric_cols
    )


def bank_rows(
    bank_quality: DataFrame, metric_cols: Iterable[str] = tuple(schemas.QUALITY_METRICS)
) -> DataFrame:
    """Return one row per network, report month and bank."""
    return _deduplicate_by_arrival(
        clean_quality_deliveries(bank_quality), schemas.QUALITY_KEY, metric_cols
    )


def build_latest_bank_rows(
    bank_quality: DataFrame, metric_cols: Iterable[str] = tuple(schemas.QUALITY_METRICS)
) -> DataFrame:
    """Filter to each network's latest month, then deduplicate as in :func:`bank_rows`."""
    latest_df = filter_latest_period(
        clean_quality_deliveries(bank_quality), ["network_id"], "report_month"
    )
    return _deduplicate_by_arrival(latest_df, schemas.QUALITY_KEY, metric_cols)


def build_flow_rows(
    bank_flows: DataFrame,
    metric_cols: Iterable[str] = tuple(schemas.FLOW_METRICS),
    min_name_length: int = 1,
) -> DataFrame:
    """Return one row per network, month and bank."""
    return _deduplicate_by_arrival(
        clean_flow_deliveries(bank_flows, min_name_length),
        schemas.FLOW_KEY,
        metric_cols,
    )
