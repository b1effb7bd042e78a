"""Incrementally join the quality and flow return streams by bank and month."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paytally.conform.deliveries import clean_flow_deliveries, clean_quality_deliveries
from paytally.conform.rules import MIN_NAME_LENGTH
from paytally.functions.calendar import fiscal_year
from paytally.operators.selection import union_by_name
from paytally.schemas import FLOW_KEY
from paytally.session import temporary_settings
from paytally.storage.scratch import stage
from paytally.storage.tables import Table, TableSpec
from paytally.streaming.job import StreamJob

MAX_MATCH_INTERVAL = timedelta(days=30)

_MICROSECOND = timedelta(microseconds=1)
# Parquet writes min/max statistics for TIMESTAMP_MICROS, but not for Spark's default INT96.
_PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_METRICS_BY_SIDE = {
    "quality": ("volume_mn", "td_pct"),
    "flow": ("remitter_vol", "beneficiary_vol"),
}
_SHARED_COLUMNS = {
    "network_id": "bigint",
    "month": "date",
    "bank_name": "string",
    **{metric: "double" for metrics in _METRICS_BY_SIDE.values() for metric in metrics},
    "fy_num": "int",
}

RETURNS = TableSpec(
    "returns",
    {
        "side": "string",
        "row_id": "bigint",
        "received_at": "timestamp",
        **_SHARED_COLUMNS,
    },
    key=("side", "row_id"),
    period="fy_num",
    partitioned=True,
    gathered=False,
)

MATCHED_RETURNS = TableSpec(
    "matched_returns",
    {"quality_row_id": "bigint", "flow_row_id": "bigint", **_SHARED_COLUMNS},
    key=("quality_row_id", "flow_row_id"),
    period="fy_num",
    partitioned=True,
    gathered=False,
)


def union_returns(bank_quality: DataFrame, bank_flows: DataFrame) -> DataFrame:
    """Union the valid rows of both inputs, batch or streaming, using the ``RETURNS`` schema."""
    dfs_by_side = {
        "quality": clean_quality_deliveries(bank_quality).withColumnRenamed(
            "report_month", "month"
        ),
        "flow": clean_flow_deliveries(bank_flows, MIN_NAME_LENGTH),
    }
    combined_df = union_by_name(
        df.withColumn("side", F.lit(side)) for side, df in dfs_by_side.items()
    )
    return RETURNS.fit(combined_df.withColumn("fy_num", fiscal_year("month")))


def match_returns(
    returns_df: DataFrame,
    max_apart: timedelta = MAX_MATCH_INTERVAL,
    either_side_filter: Column | None = None,
) -> DataFrame:
    """Join quality and flow rows for the same bank and month received within ``max_apart``.

    If ``either_side_filter`` is given, at least one row of each pair must satisfy it.
    """
    predicate = F.lit(True) if either_side_filter is None else either_side_filter
    quality_df, flows_df = (
        returns_df.filter(F.col("side") == side).select(
            *FLOW_KEY,
            "fy_num",
            *metrics,
            F.col("row_id").alias(f"{side}_row_id"),
            F.unix_micros("received_at").alias(f"{side}_at"),
            predicate.alias(f"{side}_involved"),
        )
        for side, metrics in _METRICS_BY_SIDE.items()
    )
    gap_micros = F.abs(F.col("flow_at") - F.col("quality_at"))
    joined_df = quality_df.join(flows_df, [*FLOW_KEY, "fy_num"])
    filtered_df = joined_df.filter(F.col("quality_involved") | F.col("flow_involved"))
    return filtered_df.filter(gap_micros <= max_apart // _MICROSECOND).select(
        *MATCHED_RETURNS.columns
    )


def _received_between(start_micros: int, end_micros: int) -> Column:
    """Build a range predicate directly on ``received_at`` so pushdown can skip files."""
    return F.col("received_at").between(
        *(F.timestamp_micros(F.lit(bound)) for bound in (start_micros, end_micros))
    )


class ReturnMatcher(StreamJob):
    """Appends the :func:`match_returns` output for two streams to a table, exactly once.

    Rows are matched however far out of order they arrive: each micro-batch is joined to the
    stored rows received within ``max_apart`` of its time range, regardless of that range's age.
    """

    name = "matches"

    def __init__(
        self, spark: SparkSession, root: str, max_apart: timedelta = MAX_MATCH_INTERVAL
    ):
        super().__init__(spark, root)
        self.max_apart = max_apart
        self.returns = Table(spark, RETURNS, root)
        self.pairs = Table(spark, MATCHED_RETURNS, root)

    def writer(
        self, bank_quality: DataFrame, bank_flows: DataFrame
    ) -> DataStreamWriter:
        return super().writer(union_returns(bank_quality, bank_flows))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        received_micros = F.unix_micros("received_at")
        batch_stats = Observation()
        observed_df = batch.observe(
            batch_stats,
            F.count("*"),
            F.min(received_micros),
            F.max(received_micros),
            F.collect_set("fy_num"),
        )
        existing_df = self.returns.read()
        with temporary_settings(batch.sparkSession, _PARQUET_TIMESTAMP_CONF):
            inserted_count = self.returns.insert_absent(observed_df, ["received_at"])
        batch_size, min_micros, max_micros, fiscal_years = batch_stats.get.values()
        if min_micros is None:
            return
        max_gap_micros = self.max_apart // _MICROSECOND
        in_match_window = _received_between(
            min_micros - max_gap_micros, max_micros + max_gap_micros
        )
        affected_df = self.returns.read(fiscal_years).filter(in_match_window)
        # Filtering by the batch's join keys may shuffle, so only do it if it could prune most rows.
        if (
            existing_df.filter(
                RETURNS.in_periods(fiscal_years) & in_match_window
            ).count()
            + inserted_count
            > 2 * batch_size
        ):
            join_keys_df = stage(batch.select(*FLOW_KEY, "fy_num").distinct())
            affected_df = stage(
                self.returns.matching(join_keys_df, fiscal_years).filter(
                    in_match_window
                )
            )
        # Pairs with both rows outside the batch's time range were matched when the later row arrived.
        in_batch_range = _received_between(min_micros, max_micros)
        self.pairs.insert_absent(
            match_returns(affected_df, self.max_apart, in_batch_range)
        )

    def result(self) -> DataFrame:
        return self.pairs.read().drop("fy_num")
