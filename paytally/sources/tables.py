"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paytally.schemas import INPUT_SCHEMAS, Columns, to_ddl
from paytally.storage.tables import no_rows

# By default, a file stream ignores files more than a week older than the latest file it has seen.
_ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_table_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of the input table ``name``."""
    return (
        spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        .options(**_ANY_FILE_AGE)
        .parquet(landing_dir)
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literal rows, with size statistics available to the optimizer."""
    if not rows:
        return no_rows(spark, columns)
    arrow_table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
    return spark.createDataFrame(arrow_table, to_ddl(columns))
