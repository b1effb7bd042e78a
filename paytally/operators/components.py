"""Connected components per group, with each graph given as (``node``, ``other``) edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join, max_group_rows
from paytally.storage.scratch import stage


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, for in-memory edges with 0-based IDs."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Rewrite each component as a star, linking its minimum node to each of the other nodes."""
    *by, node_col, other_col = edges.column_names
    endpoints = pa.concat_tables(
        edges.select([*by, name]).rename_columns([*by, node_col])
        for name in (node_col, other_col)
    )
    node_ids = np.zeros(len(endpoints), np.int64)
    for column in endpoints.columns:
        rank = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_idx, node_ids = np.unique(
            node_ids * (len(endpoints) + 1) + rank,
            return_index=True,
            return_inverse=True,
        )
    roots = find_component_roots(len(first_idx), *np.split(node_ids, 2))
    leaves = np.flatnonzero(roots != np.arange(len(first_idx)))
    return endpoints.take(first_idx[leaves]).append_column(
        other_col, endpoints[node_col].take(first_idx[roots[leaves]])
    )


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, in bounded chunks that may span graphs."""
    max_rows = max_group_rows(edges_df.sparkSession)

    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                buffer.append(
                    pa.table(batch.slice(start, max_rows).columns, batch.schema.names)
                )
                if sum(map(len, buffer)) >= max_rows:
                    yield from _to_star_edges(pa.concat_tables(buffer)).to_batches()
                    buffer = []
        if buffer:
            yield from _to_star_edges(pa.concat_tables(buffer)).to_batches()

    num_partitions = edges_df.count() // max_rows + 1
    return edges_df.coalesce(num_partitions).mapInArrow(
        contract_batches, edges_df.schema.toNullable()
    )


def _select_edges(
    df: DataFrame, by: Sequence[str], node_col: str, other_col: str
) -> DataFrame:
    edges_df = df.select(
        *by, F.col(node_col).alias("node"), F.col(other_col).alias("other")
    )
    return edges_df.filter(F.col("node") != F.col("other"))


def _symmetrize_edges(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return edges_df.unionByName(_select_edges(edges_df, by, "other", "node"))


def _with_min_neighbour(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    min_df = edges_df.groupBy(*by, "node").agg(
        F.least(F.min("other"), "node").alias("smallest")
    )
    return lookup_join(edges_df, min_df, [*by, "node"])


def _run_star_iteration(edges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run one large-star and one small-star step from Kiveris et al. (2014).

    Long paths shrink geometrically, and a node's neighbours are aggregated, never collected.
    """
    neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df, by), by)
    larger_neighbours_df = neighbours_df.filter(F.col("other") > F.col("node"))
    large_star_df = stage(
        _select_edges(larger_neighbours_df, by, "other", "smallest").distinct()
    )
    smaller_neighbours_df = _with_min_neighbour(large_star_df, by)
    endpoints_df = smaller_neighbours_df.withColumn(
        "end", F.explode(F.array("node", "other"))
    )
    return _select_edges(endpoints_df, by, "end", "smallest").distinct()


def _is_star_forest(edges_df: DataFrame, by: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df, by)
        .groupBy(*by, "node")
        .agg(F.count("*").alias("links"), F.min("other").alias("smallest"))
    )
    return (
        degrees_df.filter(
            (F.col("smallest") < F.col("node")) & (F.col("links") > 1)
        ).count()
        == 0
    )


def connected_components(edges_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node it is connected to.

    The minimum node itself has no output row. Edges are contracted within partitions, then star
    iterations merge components across partitions. The input is read twice, so stage it first.
    """
    edges_df = stage(_contract_within_partitions(edges_df.select(*by, "node", "other")))
    while not _is_star_forest(edges_df, by):
        edges_df = stage(_run_star_iteration(edges_df, by))
    return edges_df.withColumnRenamed("other", "component")
