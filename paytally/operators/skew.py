"""Mitigate data skew by distributing hot keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

MAX_GROUP_ROWS_SETTING = "spark.paytally.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Above this many oversized groups, skip the hot key list and treat every group as oversized.
MAX_LISTED_GROUPS = 50_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. The setting does not affect results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe many-to-one join that is eligible for AQE skew join optimisation.

    AQE broadcasts ``lookup_df`` if its runtime size allows. Otherwise it splits skewed partitions,
    but only when both sides come directly from a shuffle and nothing downstream reuses the join's
    partitioning. A plain join next to an aggregation on the same columns meets neither condition.
    Null-safe join keys get their own partitioning, so they meet both.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def transform_by_group_size(
    rows: DataFrame, by: Sequence[str], direct: Transform, spread: Transform
) -> DataFrame:
    """Apply ``direct`` to groups that fit in one task and ``spread`` to oversized groups.

    Both must compute the same result. Group sizes are counted eagerly, so that only the rows that
    need ``spread`` incur its extra shuffles. The input is read more than once, so stage it first
    if it is expensive to compute.
    """
    spark = rows.sparkSession
    oversized_df = (
        rows.groupBy(*by).count().filter(F.col("count") > max_group_rows(spark))
    )
    hot_keys = (
        oversized_df.select(*by).orderBy(*by).limit(MAX_LISTED_GROUPS + 1).toArrow()
    )
    if hot_keys.num_rows == 0:
        return direct(rows)
    if hot_keys.num_rows > MAX_LISTED_GROUPS:
        return spread(rows)
    hot_keys_df = F.broadcast(spark.createDataFrame(hot_keys))
    non_skewed_df = direct(lookup_join(rows, hot_keys_df, by, "left_anti"))
    return non_skewed_df.unionByName(
        spread(lookup_join(rows, hot_keys_df, by, "left_semi"))
    )
