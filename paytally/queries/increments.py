"""Backfill queries that load deliveries in batches, split by arrival time at given cut-offs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.numbers import exact_sum
from paytally.marts.flat import BANK_PERFORMANCE, MONTHLY
from paytally.plans import increments
from paytally.schemas import QUALITY_METRICS, QUALITY_KEY
from paytally.sources.tables import literal_table, read_table
from paytally.storage.scratch import create_scratch_folder
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import Table, TableSpec

CUT_OFF = datetime(2025, 1, 1, tzinfo=UTC)
LANDING_CUT_OFFS = (datetime(2024, 7, 1, tzinfo=UTC), datetime(2025, 4, 1, tzinfo=UTC))

_BATCH_AUDIT_COLUMNS = {
    "batch": "int",
    "appended_rows": "bigint",
    "stored_rows": "bigint",
    "null_volumes": "bigint",
    "remitter_sum": "double",
}


def _split_into_batches(deliveries: DataFrame, *cut_offs: datetime) -> list[DataFrame]:
    """Split rows by ``received_at`` into one batch per cut-off (exclusive), plus the remainder."""
    batches = []
    for cut_off in cut_offs:
        batches.append(deliveries.filter(F.col("received_at") < cut_off))
        deliveries = deliveries.filter(F.col("received_at") >= cut_off)
    return [*batches, deliveries]


def _insert_and_replay(
    deliveries: DataFrame, spec: TableSpec, insert: Callable[[Table, DataFrame], object]
) -> DataFrame:
    spark = deliveries.sparkSession
    table = Table(
        spark, spec.with_columns(batch="int"), create_scratch_folder(spark, "flat")
    )
    for batch_id, batch_df in enumerate(
        [*_split_into_batches(deliveries, CUT_OFF), deliveries], 1
    ):
        insert(table, batch_df.withColumn("batch", F.lit(batch_id)))
    return table.read()


def insert_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly table after two batches and a full replay, with each row's batch id."""
    deliveries = read_table(spark, data_dir, "monthly_figures")
    return _insert_and_replay(deliveries, MONTHLY, increments.insert_months)


def insert_new_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank table after two batches and a full replay, with each row's batch id."""
    deliveries = read_table(spark, data_dir, "bank_quality")
    return _insert_and_replay(deliveries, BANK_PERFORMANCE, increments.insert_bank_rows)


def merge_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected bank table after upserting two batches and replaying the first.

    ``action`` indicates whether the second batch inserted, updated or kept each row.
    """
    first_batch, second_batch = _split_into_batches(
        read_table(spark, data_dir, "bank_quality"), CUT_OFF
    )
    table = SnapshotTable(
        spark, increments.CORRECTED_BANKS, create_scratch_folder(spark, "flat")
    )
    for batch_id, batch_df in enumerate([first_batch, second_batch, first_batch], 1):
        increments.merge_restatements(table, batch_df, batch_id)
    action = (
        F.when(F.col("changed_in") > F.col("inserted_in"), "updated")
        .when(F.col("inserted_in") > 1, "inserted")
        .otherwise("kept")
    )
    return table.read().select(
        *QUALITY_KEY, "row_id", *QUALITY_METRICS, action.alias("action")
    )


def append_bank_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches and an empty one to a landing table; return its totals after each."""
    flows = read_table(spark, data_dir, "bank_flows")
    table = Table(
        spark, increments.FLOW_LANDING, create_scratch_folder(spark, "landing")
    )
    audit_rows = []
    for batch_id, batch_df in enumerate(
        [*_split_into_batches(flows, *LANDING_CUT_OFFS), flows.filter("false")], 1
    ):
        appended_count = table.append(batch_df)
        totals = table.read().agg(
            F.count("*"),
            F.count_if(F.isnull("remitter_vol")),
            exact_sum("remitter_vol"),
        )
        audit_rows.append((batch_id, appended_count, *totals.first()))
    return literal_table(spark, audit_rows, _BATCH_AUDIT_COLUMNS)


def extend_bank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing banks with their ids, and new banks with the next available ids."""
    table = Table(spark, increments.BANK_KEYS, create_scratch_folder(spark, "star"))
    table.append(read_table(spark, data_dir, "stored_banks"), keep_ids=True)
    first_new_id = table.next_id()
    increments.extend_bank_keys(table, read_table(spark, data_dir, "bank_flows"))
    return table.read().withColumn("is_new", F.col("bank_id") >= first_new_id)
