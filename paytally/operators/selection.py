"""Deduplicate and select rows within groups, reducing the data before each shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join
from paytally.storage.scratch import stage

SortOrder = Sequence[Column | str]


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    order_cols = [column for column in order if isinstance(column, str)]
    value_cols = [name for name in df.columns if name not in key]
    row_struct = F.struct(
        *order, *(name for name in value_cols if name not in order_cols)
    )
    deduplicated_df = df.groupBy(*key).agg(agg_func(row_struct).alias("_row"))
    return deduplicated_df.select(*key, *(f"_row.{name}" for name in value_cols))


def first_per_key(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key by ``order``. Keeps all columns, so prune them beforehand."""
    return _deduplicate_by_key(df, key, order, F.min)


def last_per_key(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key by ``order``, keeping all columns."""
    return _deduplicate_by_key(df, key, order, F.max)


def deduplicate_with_existing(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: SortOrder = (),
) -> DataFrame:
    """Return each key's existing row, or else its first incoming row with ``is_new`` set."""
    flagged_dfs = [
        existing_df.withColumn("is_new", F.lit(False)),
        incoming_df.withColumn("is_new", F.lit(True)),
    ]
    return first_per_key(union_by_name(flagged_dfs), key, ["is_new", *order])


def with_non_null_keys(df: DataFrame, **keys: Column) -> DataFrame:
    """Add the key columns and drop rows with any null key, such as notes and totals.

    The keys are produced by a generator expression. With a plain projection, Spark would push the
    filter down and parse every key twice.
    """
    parsed_keys = F.inline(
        F.array(F.struct(*(key.alias(name) for name, key in keys.items())))
    )
    return df.select("*", parsed_keys).dropna(subset=list(keys))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``position``.

    Spark turns the filter into a per-partition limit before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def filter_latest_period(
    df: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Return the rows in each group's latest period, excluding null periods.

    The latest periods are staged so that Spark knows their size and can broadcast them if small.
    Older rows are then dropped during the scan instead of being shuffled.
    """
    dated_df = df.filter(F.col(period_col).isNotNull())
    latest_df = stage(dated_df.groupBy(*by).agg(F.max(period_col).alias(period_col)))
    return lookup_join(dated_df, latest_df, [*by, period_col], "left_semi")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
