"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.operators.skew import MAX_GROUP_ROWS_SETTING
from paytally.schemas import INPUT_SCHEMAS, to_ddl

NAN, INF = math.nan, math.inf
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

# Exercise large-input code paths on small inputs: trigger skew handling and disable AQE coalescing.
SMALL_PARTITION_CONF = {
    MAX_GROUP_ROWS_SETTING: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def month(year_month: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def month_range(start_month: str, count: int) -> list[date]:
    start = month(start_month)
    indexes = range(start.month - 1, start.month - 1 + count)
    return [date(start.year + index // 12, index % 12 + 1, 1) for index in indexes]


def make_timestamp(hours: float) -> datetime:
    """Return 2024-01-01 00:00 UTC plus the given number of hours."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create an input table, defaulting to network 1 and increasing ``row_id`` and ``received_at``."""
    rows_with_defaults = (
        {
            "network_id": 1,
            "row_id": row_id,
            "received_at": make_timestamp(row_id),
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    )
    return create_df(spark, to_ddl(INPUT_SCHEMAS[name]), rows_with_defaults)


def sheet(
    path: str, rows: list, name: str = "Sheet1", index: int = 0, network: int = 1
) -> list:
    """Build the ``sheet_rows`` records for one worksheet."""
    sheet_fields = {
        "network_id": network,
        "path": path,
        "sheet_idx": index,
        "sheet_name": name,
    }
    return [
        {**sheet_fields, "row_idx": row_idx, "cells": cells}
        for row_idx, cells in enumerate(rows)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return non_float_key, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _to_tuples(df.select(*columns or "*").toArrow())


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        is_close = math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or math.isnan(actual) and math.isnan(expected)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list, expected: Iterable, tolerance: float = 1e-11
) -> None:
    """Assert that rows match in any order, allowing floating-point error within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


@cache
def _connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return pa.table(_connect_duckdb(data_dir).sql(statement))


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that column names, column types and rows match DuckDB's result for ``statement``."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected = run_sql(data_dir, statement)
    assert (
        actual_table.column_names == expected.column_names
    ), f"{actual_table.column_names}"
    assert (
        actual_table.schema.types == expected.schema.types
    ), f"{actual_table.schema} != {expected.schema}"
    assert_rows_equal(_to_tuples(actual_table), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive execution."""
    df._jdf.queryExecution().toRdd().count()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    counts = []
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return counts
