"""Compute row numbers, IDs and lead/lag values without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paytally.operators.skew import transform_by_group_size, lookup_join
from paytally.storage.scratch import stage

Numbering = Callable[[DataFrame, Sequence[str], str, int], DataFrame]

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def number_all(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers at any scale. ``order`` must uniquely identify each row.

    Each sorted range partition is numbered locally, then offset by the sizes of the preceding ones.
    The partitions are staged because their bounds are sampled and could change on recomputation.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = stage(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        name, partition_offset + F.col(name) % (1 << _ROW_OFFSET_BITS)
    )


def number_few(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Number small, bounded inputs (e.g. distinct months) like :func:`number_all`, in one step."""
    other_cols = [column for column in rows.columns if column not in order]
    sorted_df = rows.agg(
        F.sort_array(F.collect_list(F.struct(*order, *other_cols))).alias("rows")
    )
    numbered_df = sorted_df.select(F.posexplode("rows"))
    return numbered_df.select(
        "col.*", (F.col("pos").cast("bigint") + start).alias(name)
    )


@dataclass(frozen=True)
class SinglePartitionOps:
    """Ordered window operations for groups that each fit in a single partition."""

    by: Sequence[str]
    order: Sequence[str]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return rows.withColumn(name, F.row_number().over(self._window()))

    def neighbour(
        self, rows: DataFrame, column: str, offset: int, name: str
    ) -> DataFrame:
        """Add the value of ``column`` from ``offset`` rows ahead in the group, or null if none."""
        return rows.withColumn(name, F.lead(column, offset).over(self._window()))


@dataclass(frozen=True)
class MultiPartitionOps:
    """Distributed equivalent of :class:`SinglePartitionOps` for groups of any size."""

    by: Sequence[str]
    order: Sequence[str]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return number_all(rows, [*self.by, *self.order], "_place")

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        indexed_df = self._placed(rows)
        group_starts_df = indexed_df.groupBy(*self.by).agg(
            F.min("_place").alias("_first")
        )
        position = (F.col("_place") - F.col("_first") + 1).cast("int")
        numbered_df = lookup_join(indexed_df, group_starts_df, self.by).withColumn(
            name, position
        )
        return numbered_df.drop("_place", "_first")

    def neighbour(
        self, rows: DataFrame, column: str, offset: int, name: str
    ) -> DataFrame:
        indexed_df = self._placed(rows)
        shifted_df = indexed_df.select(
            *self.by,
            (F.col("_place") - offset).alias("_place"),
            F.col(column).alias(name),
        )
        return lookup_join(indexed_df, shifted_df, ["_place", *self.by], "left").drop(
            "_place"
        )


OrderedOps = SinglePartitionOps | MultiPartitionOps


def transform_ordered_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, OrderedOps], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to every group, choosing the ``OrderedOps`` implementation by group size.

    Only exact duplicates may tie in ``order``. Oversized groups are deduplicated first because
    range partitioning cannot split ties, so duplicates must not affect the result of ``transform``.
    """
    return transform_by_group_size(
        rows,
        by,
        direct=lambda groups_df: transform(groups_df, SinglePartitionOps(by, order)),
        spread=lambda groups_df: transform(
            groups_df.distinct(), MultiPartitionOps(by, order)
        ),
    )
