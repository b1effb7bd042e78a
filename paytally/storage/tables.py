"""Append-only Parquet tables with a fixed schema.

Each table supports one writer at a time. Appends are not transactional, but ``insert_absent`` is
idempotent: retrying after a failure inserts only the missing rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.functions.numbers import finite_or_null_sql
from paytally.operators.numbering import Numbering
from paytally.operators.selection import first_per_key
from paytally.operators.skew import lookup_join
from paytally.schemas import Columns, to_ddl
from paytally.storage.folders import Folder
from paytally.storage.scratch import stage, temporary_stages

log = logging.getLogger(__name__)

# Above this many rows, shuffling a batch costs more than the extra job that avoids it.
_LARGE_BATCH_ROWS = 100_000

_NEXT_ID_FILE = "_next_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class InsertCounts(NamedTuple):
    offered: int
    inserted: int


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    Attributes:
        key: The unique key columns, compared with null-safe equality.
        period: A calendar column determined by the key. A load reads only the periods present
            in its batch.
        partitioned: Whether to partition by period. Otherwise files are sorted by period.
        id_column: A generated surrogate key. New IDs are greater than all existing ones.
        numbering: Assigns consecutive IDs in key order. Without it, each task generates IDs
            during the write, which adds no overhead but leaves gaps.
        verbatim: Whether to preserve NaN and infinities for auditing instead of storing null.
        gathered: Whether to rebalance by period before a partitioned write. Otherwise each task
            writes one file per period, which suits batches with few periods.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    period: str | None = None
    partitioned: bool = False
    id_column: str | None = None
    numbering: Numbering | None = None
    verbatim: bool = False
    gathered: bool = True

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy with additional columns, which readers using the original spec ignore."""
        return replace(self, columns={**self.columns, **columns})

    def fit(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""

        def build_cast_expr(name: str, dtype: str) -> str:
            cast_expr = f"CAST(`{name}` AS {dtype})"
            expr = (
                finite_or_null_sql(cast_expr)
                if dtype == "double" and not self.verbatim
                else cast_expr
            )
            return f"{expr} AS `{name}`"

        return df.selectExpr(
            *(build_cast_expr(name, dtype) for name, dtype in self.columns.items())
        )

    def pad(self, df: DataFrame) -> DataFrame:
        """Add any missing columns as nulls, then apply :meth:`fit`."""
        missing_cols = {
            name: F.lit(None) for name in self.columns if name not in df.columns
        }
        return self.fit(df.withColumns(missing_cols))

    def periods_of(self, df: DataFrame) -> list:
        """Collect the distinct periods in ``df``. Calendar periods have low cardinality."""
        return [period for (period,) in df.select(self.period).distinct().collect()]

    def period_set(self) -> Column:
        """Aggregate distinct periods as ``periods``, wrapped in structs to preserve nulls."""
        return F.collect_set(F.struct(self.period or F.lit(0))).alias("periods")

    def period_folder(self, period: object) -> str:
        return f"{self.period}={_NULL_PARTITION if period is None else period}"

    def in_periods(self, periods: Sequence) -> Column:
        """Build a period filter that supports partition pruning and predicate pushdown."""
        dtype = self.columns[self.period]
        literals = ", ".join(
            f"{dtype}('{value}')" for value in periods if value is not None
        )
        predicate = F.expr(f"`{self.period}` IN ({literals})" if literals else "false")
        return predicate | F.isnull(self.period) if None in periods else predicate


def no_rows(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given columns that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(1).filter("false").selectExpr(*null_exprs)


class Table:
    """An append-only table defined by ``spec`` and stored in its own folder under ``root``.

    If it is registered in the catalog as ``sql_name``, writes are immediately visible in SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        sql_name: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.sql_name = sql_name

    def read(self, periods: Sequence | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given periods.

        Do not combine reads from before and after a write: Spark treats them as the same scan.
        """
        names, paths = self.folder.names(), [root := str(self.folder)]
        if periods is not None and self.spec.partitioned:
            names = sorted(set(names) & set(map(self.spec.period_folder, periods)))
            paths = [f"{root}/{name}" for name in names]
        if not names:
            return no_rows(self.spark, self.spec.columns)
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", root
        )
        df = reader.parquet(*paths).select(*self.spec.columns)
        return df if periods is None else df.filter(self.spec.in_periods(periods))

    def matching(
        self, keys_df: DataFrame, periods: Sequence | None = None
    ) -> DataFrame:
        """Return the rows in the given periods that match ``keys_df``, using a semi join.

        Stage ``keys_df`` first so Spark can broadcast it when small and avoid shuffling the table.
        """
        return lookup_join(self.read(periods), keys_df, keys_df.columns, "left_semi")

    def append(self, df: DataFrame, keep_ids: bool = False) -> int:
        """Append all rows and return the row count. ``keep_ids`` preserves the IDs in ``df``."""
        spec = (
            replace(self.spec, id_column=None, numbering=None)
            if keep_ids
            else self.spec
        )
        first_id = self.next_id() if self.spec.id_column else None
        if spec.numbering:
            df = spec.numbering(df, spec.key, spec.id_column, first_id)
        if spec.partitioned and spec.gathered:
            # Rebalance by period to avoid small files while still splitting oversized partitions.
            df = df.hint("rebalance", spec.period)
        elif spec.period:
            df = df.sortWithinPartitions(spec.period)
        if spec.id_column and not spec.numbering:
            df = df.withColumn(
                spec.id_column, F.monotonically_increasing_id() + first_id
            )

        observation = Observation()
        id_column = self.spec.id_column
        max_id = F.max(id_column or F.lit(0)).alias("id")
        df = spec.fit(df).observe(
            observation, F.count("*").alias("n"), max_id, spec.period_set()
        )
        if id_column:
            # Invalidate the cached next ID so that it is recomputed from data if the write fails.
            self.folder.revise_note(_NEXT_ID_FILE, "")
        writer = df.write.mode("append")
        writer.parquet(
            str(self.folder), partitionBy=spec.period if spec.partitioned else None
        )
        metrics = observation.get
        if id_column:
            self.folder.revise_note(
                _NEXT_ID_FILE, f"{max(first_id, (metrics['id'] or 0) + 1)}\n"
            )
        self._announce([period for (period,) in metrics["periods"]])
        log.info("%s: %d rows added", spec.name, metrics["n"])
        return metrics["n"]

    def insert_absent(self, df: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Insert rows with new keys and return the inserted count. Existing rows are unchanged.

        Deduplicates to the first row per key by ``order_by``. Without it, keys must be unique.
        """
        if self.folder.has_data():
            return self._top_up(df, order_by).inserted
        return self.append(self._winners(df, order_by))

    def offer(self, df: DataFrame, order_by: Sequence[str] = ()) -> InsertCounts:
        """Insert like :meth:`insert_absent`, returning both the input and inserted row counts."""
        if self.folder.has_data():
            counts = self._top_up(df, order_by)
        else:
            run_initial_load = partial(self.append, self._winners(df, order_by))
            counts = InsertCounts(
                *run_concurrently(self.spark, df.count, run_initial_load)
            )
        log.info("%s: %d rows offered, %d inserted", self.spec.name, *counts)
        return counts

    def refresh(self) -> None:
        """Refresh the table's partition and file metadata in the catalog."""
        if not self.sql_name:
            return
        if self.spec.partitioned:
            self.spark.catalog.recoverPartitions(self.sql_name)
        self.spark.catalog.refreshTable(self.sql_name)

    def next_id(self) -> int:
        """Return the next available ID."""
        if (cached_id := self.folder.read_note(_NEXT_ID_FILE) or "").endswith("\n"):
            return int(cached_id)
        if not self.folder.has_data():
            return 1
        # Only the V2 Parquet reader supports aggregate pushdown, which reads MAX from file footers.
        v2_session = self.spark.newSession()
        v2_session.conf.set("spark.sql.sources.useV1SourceList", "")
        v2_session.conf.set("spark.sql.parquet.aggregatePushdown", True)
        existing_df = v2_session.read.schema(to_ddl(self.spec.columns)).parquet(
            str(self.folder)
        )
        max_id = existing_df.agg(F.max(self.spec.id_column)).first()[0]
        return 1 if max_id is None else max_id + 1

    def _needed(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return df.select(
            *(name for name in df.columns if name in (*self.spec.columns, *order_by))
        )

    def _winners(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        df = self._needed(df, order_by)
        return first_per_key(df, self.spec.key, order_by) if order_by else df

    @temporary_stages()
    def _top_up(self, df: DataFrame, order_by: Sequence[str]) -> InsertCounts:
        """Insert rows with new keys into a non-empty table.

        One pass stages the batch and collects its row count and periods. The row count then
        determines the join strategy.
        """
        spec, observation = self.spec, Observation()
        df = self._needed(df, order_by)
        batch_df = stage(
            df.observe(observation, F.count("*").alias("offered"), spec.period_set())
        )
        metrics = observation.get
        if not metrics["offered"]:
            return InsertCounts(0, 0)
        periods = [period for (period,) in metrics["periods"]] if spec.period else None
        existing_keys_df = self.matching(batch_df.select(*spec.key), periods).select(
            *spec.key
        )
        if metrics["offered"] > _LARGE_BATCH_ROWS:
            # Spark shuffles the whole batch unless size statistics show it can broadcast the keys.
            existing_keys_df = stage(existing_keys_df)
        new_df = lookup_join(batch_df, existing_keys_df, spec.key, "left_anti")
        return InsertCounts(
            metrics["offered"], self.append(self._winners(new_df, order_by))
        )

    def _announce(self, periods: Sequence) -> None:
        """Register the written partitions and refresh the table, skipping partition discovery."""
        if not (self.sql_name and periods):
            return
        if self.spec.partitioned:
            values = ("NULL" if period is None else f"'{period}'" for period in periods)
            partition_specs = " ".join(
                f"PARTITION ({self.spec.period} = {value})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.sql_name)
