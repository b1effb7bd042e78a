"""Daily counts of incoming bank rows, used to detect senders of duplicate or late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.calendar import month_index, utc_day
from paytally.storage.scratch import stage
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import Table, TableSpec
from paytally.streaming.job import StreamJob

# For example, January data is late if it arrives on or after 1 March.
LATE_AFTER_MONTHS = 2

_DAY = ("network_id", "day")

# Duplicates share the original's arrival time, so a day's counts depend only on its ledger rows.
LEDGER = TableSpec(
    "arrival_ledger",
    {
        "batch_id": "bigint",
        "row_id": "bigint",
        "network_id": "bigint",
        "day": "date",
        "report_month": "date",
        "copies": "bigint",
        "arrival_month": "date",
    },
    key=("batch_id", "row_id"),
    period="arrival_month",
    partitioned=True,
)

DAILY_COUNTS = TableSpec(
    "daily_arrivals",
    {
        "network_id": "bigint",
        "day": "date",
        "deliveries": "bigint",
        "distinct_rows": "bigint",
        "late_rows": "bigint",
        "undated_rows": "bigint",
        "year": "int",
    },
    key=_DAY,
    period="year",
)


def daily_counts(ledger_df: DataFrame) -> DataFrame:
    """Count deliveries and distinct, late and undated rows per network and day."""
    deduplicated_df = ledger_df.groupBy(*_DAY, "row_id", "report_month").agg(
        F.sum("copies").alias("copies")
    )
    is_late = month_index("day") - month_index("report_month") >= LATE_AFTER_MONTHS
    return deduplicated_df.groupBy(*_DAY).agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("distinct_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.count_if(F.isnull("report_month")).alias("undated_rows"),
    )


class ArrivalMonitor(StreamJob):
    """Maintains exact daily counts for a ``bank_quality`` stream, even with out-of-order data."""

    name = "arrivals"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = Table(spark, LEDGER, root)
        self.counts = SnapshotTable(spark, DAILY_COUNTS, root)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.withColumns(
            {"batch_id": F.lit(batch_id), "day": utc_day("received_at")}
        )
        arrivals_df = arrivals_df.withColumn(LEDGER.period, F.trunc("day", "month"))
        grouped_arrivals = arrivals_df.groupBy(
            *LEDGER.key, *_DAY, "report_month", LEDGER.period
        )
        self.ledger.insert_absent(grouped_arrivals.agg(F.count("*").alias("copies")))

        days_df = stage(arrivals_df.select(*_DAY, LEDGER.period).distinct())
        affected_df = self.ledger.matching(days_df, LEDGER.periods_of(days_df))
        self.counts.upsert(daily_counts(affected_df).withColumn("year", F.year("day")))

    def result(self) -> DataFrame:
        return self.counts.read().drop("year")
