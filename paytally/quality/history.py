"""SCD Type 2 history of monthly metrics, including restatements that insert-only loads ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.conform.deliveries import clean_monthly_deliveries
from paytally.functions.calendar import fiscal_year
from paytally.operators.numbering import OrderedOps, transform_ordered_groups
from paytally.schemas import ARRIVAL_ORDER, MONTH_KEY, TOTAL_METRICS
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import TableSpec

HISTORY = TableSpec(
    "monthly_history",
    {
        "network_id": "bigint",
        "month": "date",
        "version": "int",
        **TOTAL_METRICS,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "fy_num": "int",
    },
    key=(*MONTH_KEY, "version"),
    period="fy_num",
)


def _versions(deliveries: DataFrame, steps: OrderedOps) -> DataFrame:
    with_previous = steps.neighbour(deliveries, "figures", -1, "previous")
    changes = with_previous.filter(
        ~F.col("figures").eqNullSafe(F.col("previous"))
    ).drop("previous")
    return steps.neighbour(
        steps.number(changes, "version"), "received_at", 1, "valid_to"
    )


def restatement_history(monthly_figures: DataFrame) -> DataFrame:
    """Return one row per version of a month's metrics, with its validity interval."""
    deliveries = clean_monthly_deliveries(monthly_figures).select(
        *MONTH_KEY, *ARRIVAL_ORDER, F.struct(*TOTAL_METRICS).alias("figures")
    )
    return transform_ordered_groups(
        deliveries, MONTH_KEY, ARRIVAL_ORDER, _versions
    ).select(
        *MONTH_KEY,
        "version",
        "figures.*",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def rebuild_history_table(monthly_figures: DataFrame, root: str) -> SnapshotTable:
    """Rebuild the history table under ``root`` from all deliveries."""
    table = SnapshotTable(monthly_figures.sparkSession, HISTORY, root)
    table.replace(
        restatement_history(monthly_figures).withColumn("fy_num", fiscal_year("month"))
    )
    return table
