"""Compute ranks, totals and medians for groups that may be too large to sort in one task.

Rows are first counted per distinct value (level), so ties cannot cause skew. Levels are then split
into range buckets (bands). Each band is sorted independently, and its rank offset is computed from
just one summary row per band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.numbers import exact_sum, split_decimal_sql
from paytally.operators.skew import transform_by_group_size
from paytally.storage.scratch import stage

# Each log-scale band spans about 0.4% of its values' magnitude; about 360,000 cover all doubles.
_BAND_BY_MAGNITUDE = "coalesce(signum(level) * rint(log1p(abs(level)) * 256), 0)"


def _level_sql(value_col: str) -> str:
    return f"coalesce({value_col}, double('-inf'))"


def _levels_sql(relation: str, by: Sequence[str], value_col: str) -> str:
    return f"""
        SELECT {", ".join(by)}, {_level_sql(value_col)} AS level, count(*) AS tied
        FROM {relation} GROUP BY ALL
    """


def _ranks_sql(banded_levels: str, by: Sequence[str]) -> str:
    group_cols = ", ".join(by)
    decimal, remainder = split_decimal_sql("if(level > double('-inf'), level, NULL)")
    return f"""
        WITH band_sizes AS (
            SELECT {group_cols}, band, sum(tied) AS band_rows,
                   sum(tied * {decimal}) AS band_total, sum(tied * {remainder}) AS band_rest
            FROM {banded_levels} GROUP BY ALL
        ), bands AS (
            SELECT {group_cols}, band,
                   sum(band_rows) OVER (PARTITION BY {group_cols} ORDER BY band DESC) - band_rows
                       AS rows_above,
                   sum(band_rows) OVER (PARTITION BY {group_cols}) AS group_rows,
                   double(sum(band_total) OVER (PARTITION BY {group_cols}))
                       + sum(band_rest) OVER (PARTITION BY {group_cols}) AS group_total
            FROM band_sizes
        )
        SELECT {group_cols}, level, tied, group_rows, group_total,
               rows_above + sum(tied) OVER (PARTITION BY {group_cols}, band ORDER BY level DESC)
                   - tied + 1 AS rank
        FROM {banded_levels} JOIN bands USING ({group_cols}, band)
    """


def _with_ranks_sql(
    relation: str, ranks: str, by: Sequence[str], value_col: str
) -> str:
    join_condition = " AND ".join(f"member.{name} = ranked.{name}" for name in by)
    return f"""
        SELECT member.*, int(ranked.rank) AS rank, ranked.group_total
        FROM {relation} AS member
        JOIN {ranks} AS ranked ON {join_condition} AND {_level_sql("member." + value_col)} = ranked.level
    """


def _ranked_levels(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Rank distinct values, using range partitioning to balance the bands for any distribution."""
    spark = df.sparkSession
    levels_df = spark.sql(
        _levels_sql("{rows}", by, value_col), rows=df
    ).repartitionByRange(*by, "level")
    # Stage the result because range bounds are sampled and could change on recomputation.
    banded_df = stage(levels_df.withColumn("band", F.spark_partition_id()))
    return spark.sql(_ranks_sql("{levels}", by), levels=banded_df)


def rank_and_total(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add ``group_total`` and each row's ``rank`` by descending finite ``value_col``.

    Ties share a rank and leave a gap; nulls tie for last. The ``by`` columns must not be null.
    """

    def rank_with_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by)
        rank = F.rank().over(window.orderBy(F.desc_nulls_last(value_col)))
        return groups_df.withColumns(
            {"rank": rank, "group_total": exact_sum(value_col, over=window)}
        )

    def rank_with_bands(groups_df: DataFrame) -> DataFrame:
        query = _with_ranks_sql("{rows}", "{ranks}", by, value_col)
        return groups_df.sparkSession.sql(
            query, rows=groups_df, ranks=_ranked_levels(groups_df, by, value_col)
        )

    return transform_by_group_size(df, by, rank_with_window, rank_with_bands)


def rank_and_total_sql(relation: str, by: Sequence[str], value_col: str) -> str:
    """Build the SQL equivalent of :func:`rank_and_total` for use in a view.

    A view cannot stage sampled range partitions, so values are banded by magnitude instead.
    """
    return f"""
        WITH levels AS (
            SELECT *, {_BAND_BY_MAGNITUDE} AS band FROM ({_levels_sql(relation, by, value_col)})
        ), ranks AS ({_ranks_sql("levels", by)})
        {_with_ranks_sql(relation, "ranks", by, value_col)}
    """


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median of a finite ``value_col`` as ``output_col``.

    Avoids Spark's built-in ``median``, which holds all of a group's values in one task's memory.
    """
    median_rank = (F.col("group_rows") + 1) / 2
    first_rank = F.col("rank")
    last_rank = F.col("rank") + F.col("tied") - 1
    levels_df = _ranked_levels(df.filter(F.isnotnull(value_col)), by, value_col)
    middle_df = levels_df.filter(
        (first_rank <= F.ceil(median_rank)) & (last_rank >= F.floor(median_rank))
    )
    return middle_df.groupBy(*by).agg(F.avg("level").alias(output_col))
