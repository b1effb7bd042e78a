"""Staging and broadcast helpers for jobs with corpus-sized shuffles."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.session import temporary_settings
from paytally.storage.scratch import create_scratch_folder, stage, temporary_stages

MAX_BROADCAST_ROWS = 2_000_000

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # A row can be several megabytes, so keep row groups small and check their size often.
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def settle(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint directory and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _SETTINGS):
        return stage(df)


def materialise_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialise a job's result as Parquet and clean up the intermediate tables it staged."""
    output_path = create_scratch_folder(spark, "result")
    with temporary_stages(), temporary_settings(spark, _SETTINGS):
        result = job()
        result.write.mode("append").parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows``. Expects a narrow, materialised table."""
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need it installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
