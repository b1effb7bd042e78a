"""Exactly-once streaming ingestion into the flat mart's tables, keeping the first record per key.

Point the jobs at a mart's root to feed its views and exports. Each row also records its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paytally.concurrency import run_concurrently
from paytally.conform.deliveries import clean_quality_deliveries
from paytally.conform.layouts import materialise_layouts, find_rejected_files
from paytally.conform.rules import YEARLY
from paytally.conform.workbooks import extract_yearly_rows
from paytally.functions.calendar import calendar_columns
from paytally.marts.flat import BANK_PERFORMANCE, MONTHLY
from paytally.marts.mart import SKIPPED
from paytally.schemas import (
    ARRIVAL_ORDER,
    FILE_KEY,
    MONTH_KEY,
    QUALITY_METRICS,
    QUALITY_KEY,
    SHEET_ORDER,
    TOTAL_METRICS,
)
from paytally.sources.files import list_files, with_file_content
from paytally.sources.workbooks import decode_workbooks, has_role
from paytally.storage.scratch import stage
from paytally.storage.tables import Table, TableSpec
from paytally.streaming.job import StreamJob

STREAMED_BANKS = BANK_PERFORMANCE.with_columns(row_id="bigint")
STREAMED_MONTHS = MONTHLY.with_columns(path="string")

PROCESSED_FILES = TableSpec(
    "handled_files",
    {"network_id": "bigint", "path": "string", "modified_at": "timestamp"},
    key=(*FILE_KEY, "modified_at"),
)


class BankIngest(StreamJob):
    """Loads a stream of ``bank_quality`` rows into the bank table."""

    name = "banks"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.banks = Table(spark, STREAMED_BANKS, root)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.banks.insert_absent(
            clean_quality_deliveries(batch_df, keep_undated=True), ARRIVAL_ORDER
        )

    def result(self) -> DataFrame:
        return self.banks.read().select(*QUALITY_KEY, "row_id", *QUALITY_METRICS)


class WorkbookIngest(StreamJob):
    """Loads monthly rows from yearly workbooks as they land under ``input_root``.

    The job takes no input stream. Each trigger lists the folders and reads only files that are
    missing from ``handled`` or have a different modification time. Rejected files are recorded
    in ``skipped``.
    """

    name = "workbooks"

    def __init__(self, spark: SparkSession, root: str, input_root: str):
        super().__init__(spark, root)
        self.input_root = input_root
        self.monthly = Table(spark, STREAMED_MONTHS, root)
        self.skipped = Table(spark, SKIPPED, root)
        self.handled = Table(spark, PROCESSED_FILES, root)

    def writer(self) -> DataStreamWriter:
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return super().writer(
            rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = list_files(self.spark, self.input_root).filter(has_role(YEARLY.role))
        new_files_df = stage(
            files_df.join(self.handled.read(), list(PROCESSED_FILES.key), "left_anti")
        )
        if not new_files_df.isEmpty():
            self._load(new_files_df)
            self.handled.append(new_files_df)

    def _load(self, new_files_df: DataFrame) -> None:
        grid_df = stage(
            decode_workbooks(with_file_content(new_files_df, self.input_root))
        )
        layouts = materialise_layouts(grid_df, [YEARLY])
        monthly_df = stage(extract_yearly_rows(grid_df, layouts))
        enriched_df = monthly_df.join(new_files_df, list(FILE_KEY)).withColumns(
            calendar_columns()
        )
        rejected_df = SKIPPED.pad(
            find_rejected_files(layouts, {YEARLY.name: monthly_df})
        )
        run_concurrently(
            self.spark,
            lambda: self.monthly.insert_absent(
                enriched_df, ["modified_at", *SHEET_ORDER]
            ),
            lambda: self.skipped.insert_absent(rejected_df),
        )

    def result(self) -> DataFrame:
        return self.monthly.read().select(*MONTH_KEY, *TOTAL_METRICS, "path")
