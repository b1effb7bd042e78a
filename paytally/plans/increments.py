"""Incremental batch loads of typed deliveries: append, insert new keys, or upsert restatements."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.deliveries import (
    clean_flow_deliveries,
    clean_monthly_deliveries,
    clean_quality_deliveries,
)
from paytally.functions.calendar import calendar_columns
from paytally.marts.flat import FlatMart
from paytally.operators.numbering import number_all
from paytally.operators.selection import last_per_key
from paytally.schemas import ARRIVAL_ORDER, INPUT_SCHEMAS, QUALITY_KEY
from paytally.storage.scratch import stage, temporary_stages
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import InsertCounts, Table, TableSpec

log = logging.getLogger(__name__)

FLOW_LANDING = TableSpec("bank_flows", INPUT_SCHEMAS["bank_flows"])

BANK_KEYS = TableSpec(
    "bank_keys",
    INPUT_SCHEMAS["stored_banks"],
    key=("bank_name",),
    id_column="bank_id",
    numbering=number_all,
)

CORRECTED_BANKS = TableSpec(
    "bank_performance_corrected",
    {**INPUT_SCHEMAS["bank_quality"], "inserted_in": "int", "changed_in": "int"},
    key=QUALITY_KEY,
    period="report_month",
)


class MergeCounts(NamedTuple):
    inserted: int
    updated: int


def insert_months(table: Table, monthly_figures: DataFrame) -> InsertCounts:
    """Insert a batch's new months into a monthly table. Restated months are ignored."""
    months = clean_monthly_deliveries(monthly_figures).withColumns(calendar_columns())
    return table.offer(months, ARRIVAL_ORDER)


def insert_bank_rows(table: Table, bank_quality: DataFrame) -> InsertCounts:
    """Insert a batch's new keys into a bank table. A bank's undated rows count as one key."""
    return table.offer(
        clean_quality_deliveries(bank_quality, keep_undated=True), ARRIVAL_ORDER
    )


def load_flat_from_deliveries(
    mart: FlatMart, monthly_figures: DataFrame, bank_quality: DataFrame
) -> dict[str, int]:
    """Load typed deliveries into both flat tables and return the inserted row count per table."""
    mart.create()
    monthly_counts, bank_counts = run_concurrently(
        mart.spark,
        lambda: insert_months(mart.monthly, monthly_figures),
        lambda: insert_bank_rows(mart.banks, bank_quality),
    )
    return {
        "monthly": monthly_counts.inserted,
        "bank_performance": bank_counts.inserted,
    }


def extend_bank_keys(table: Table, bank_flows: DataFrame) -> int:
    """Insert new banks into a ``BANK_KEYS`` table with the next surrogate keys, in name order."""
    return table.insert_absent(
        clean_flow_deliveries(bank_flows).select("bank_name").distinct()
    )


@temporary_stages()
def merge_restatements(
    table: SnapshotTable, bank_quality: DataFrame, batch: int
) -> MergeCounts:
    """Upsert a batch into a ``CORRECTED_BANKS`` table, keeping the latest delivery per key.

    Only new or updated rows are written, and replaying an old batch is a no-op.
    """
    incoming = clean_quality_deliveries(bank_quality)
    arrival = F.struct(*ARRIVAL_ORDER)
    existing = table.read(table.spec.periods_of(incoming))
    existing = existing.select(
        *QUALITY_KEY, "inserted_in", arrival.alias("stored_arrival")
    )
    joined = last_per_key(incoming, QUALITY_KEY, ARRIVAL_ORDER).join(
        existing, [*QUALITY_KEY], "left"
    )

    is_new = F.isnull("inserted_in")
    observation = Observation()
    count_exprs = F.count_if(is_new).alias("inserted"), F.count_if(~is_new).alias(
        "updated"
    )
    changes = (
        joined.filter(is_new | (arrival > F.col("stored_arrival")))
        .observe(observation, *count_exprs)
        .fillna({"inserted_in": batch})
        .withColumn("changed_in", F.lit(batch))
    )
    table.upsert(stage(table.spec.fit(changes)))
    counts = MergeCounts(**observation.get)
    log.info("%s: %d rows inserted, %d updated", table.spec.name, *counts)
    return counts
