"""Entity resolution for bank names: detect and cluster spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.functions.banks import name_key
from paytally.operators.components import connected_components
from paytally.operators.skew import lookup_join
from paytally.schemas import NETWORK_BANK_KEY
from paytally.storage.scratch import stage


def _count_names(deliveries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return deliveries.groupBy(*key_cols).agg(
        F.count_distinct("row_id").alias("name_rows")
    )


def _most_frequent_name() -> Column:
    return F.min_by("bank_name", F.struct(-F.col("name_rows"), "bank_name"))


def find_name_variants(deliveries: DataFrame) -> DataFrame:
    """Map names differing only in case, punctuation or legal suffix to the most frequent one."""
    names_df = _count_names(deliveries, ["bank_name"]).withColumn(
        "name_key", name_key("bank_name")
    )
    name_keys_df = names_df.groupBy("name_key").agg(
        _most_frequent_name().alias("preferred_name"),
        F.count_if(F.col("name_key") != "").alias("spellings"),
    )
    variants_df = lookup_join(
        names_df, name_keys_df.filter(F.col("spellings") > 1), ["name_key"]
    )
    return variants_df.select("bank_name", "name_key", "name_rows", "preferred_name")


def _wildcard_pattern_columns() -> list[Column]:
    """Return the pattern key: network, wildcard position in ``node``, and remaining text."""
    node, wildcard_slot = F.col("node"), F.col("hole")
    prefix_length = F.shiftright(wildcard_slot, 1)
    remaining_text = F.concat(
        F.left(node, prefix_length),
        F.substr(node, prefix_length + wildcard_slot % 2 + 1),
    )
    return [F.col("network_id"), prefix_length, remaining_text]


def find_wildcard_collisions(spellings: DataFrame) -> DataFrame:
    """Return ``spelling`` ids and wildcard slots with colliding hashes, without shuffling text."""
    wildcard_slots = F.explode(F.sequence(F.lit(0), 2 * F.length("node")))
    hashed_df = spellings.withColumn("hole", wildcard_slots).select(
        "spelling", "hole", F.xxhash64(*_wildcard_pattern_columns()).alias("hash")
    )
    counted_df = hashed_df.withColumn(
        "uses", F.count("*").over(Window.partitionBy("hash"))
    )
    return counted_df.filter(F.col("uses") > 1).drop("uses")


def build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges connecting a network's distinct ``node`` strings at edit distance 1.

    Each string generates one wildcard pattern per character and one per insertion point. Two
    strings are one edit apart if and only if they share a pattern. A pattern matches at most one
    string per alphabet character, and each match is linked only to the smallest, which avoids
    pairwise comparison. Only patterns whose hashes collide are rebuilt and compared.
    """
    indexed_df = stage(
        spellings.withColumn("spelling", F.monotonically_increasing_id())
    )
    candidates_df = find_wildcard_collisions(indexed_df).join(indexed_df, "spelling")
    min_node = F.min("node").over(Window.partitionBy(*_wildcard_pattern_columns()))
    edges_df = candidates_df.select("network_id", "node", min_node.alias("other"))
    return edges_df.filter(F.col("node") != F.col("other"))


def name_clusters(deliveries: DataFrame) -> DataFrame:
    """Cluster each network's names transitively by single-character edits, ignoring case."""
    names_df = stage(
        _count_names(deliveries, NETWORK_BANK_KEY).withColumn(
            "node", F.lower("bank_name")
        )
    )
    spelling_key = ["network_id", "node"]
    cluster_key = ["network_id", "component"]
    edges_df = stage(build_single_edit_edges(names_df.select(*spelling_key).distinct()))
    assigned_df = lookup_join(
        names_df, connected_components(edges_df, ["network_id"]), spelling_key, "left"
    )
    assigned_df = assigned_df.withColumn("component", F.coalesce("component", "node"))
    clusters_df = assigned_df.groupBy(*cluster_key).agg(
        _most_frequent_name().alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup_join(assigned_df, clusters_df, cluster_key).select(
        *NETWORK_BANK_KEY, "name_rows", "cluster_name", "cluster_size"
    )
