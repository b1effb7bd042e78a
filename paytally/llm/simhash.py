"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

When split into ``k // 2 + 1`` segments, two fingerprints within Hamming distance ``k`` have a
segment that differs by at most one bit. Each segment value is therefore indexed by its one-bit
wildcard variants, and an equi-join on the variants finds candidate pairs. The index holds distinct
values rather than documents, so each variant maps to at most two values regardless of the number
of duplicates. Fingerprints for each candidate pair are compared in blocks, and each task emits
only a spanning forest of the matching edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    slice_by_size,
    list_lengths,
    offsets,
    positions_within_runs,
)
from paytally.llm.columns import DOCUMENT_KEY, document_key, text_or_empty
from paytally.llm.staging import broadcast_if_small, settle
from paytally.operators.components import connected_components, find_component_roots
from paytally.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 50_000
_COMPARISON_BATCH_SIZE = 500_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hash_bytes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _HASH_BATCH_SIZE]).reshape(
            -1, _BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY``, ``id`` and 64-bit ``fingerprint`` (a signed long)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return docs.select(
        *document_key(id_col, text_col),
        F.col(id_col).alias("id"),
        simhash(text_or_empty(text_col).cast("binary")).alias("fingerprint"),
    )


def _explode_segments(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per segment, with its ``mask`` and masked ``value``."""
    n_segments = max_distance // 2 + 1
    boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = np.array(
        [2**high - 2**low for low, high in zip(boundaries, boundaries[1:])], np.uint64
    )
    return distinct_fingerprints.withColumn(
        "mask", F.explode(F.lit(masks.view(np.int64)))
    ).select(
        "fingerprint",
        "mask",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )


def _find_one_bit_pairs(segment_values: DataFrame) -> DataFrame:
    """Pair each segment ``value`` with every larger ``other`` that differs by exactly one bit."""
    bit_masks = F.lit(
        (np.uint64(1) << np.arange(_BITS, dtype=np.uint64)).view(np.int64)
    )
    wildcard = F.col("wildcard")
    variants = (
        segment_values.select("mask", "value", F.explode(bit_masks).alias("wildcard"))
        .filter(F.col("mask").bitwiseAND(wildcard) != 0)
        .withColumn("variant", F.col("value").bitwiseOR(wildcard))
    )
    join_keys = ["mask", "wildcard", "variant"]
    bit_unset = variants.filter(F.col("value") != F.col("variant")).select(*join_keys)
    bit_set = variants.filter(F.col("value") == F.col("variant")).select(*join_keys)
    matched_variants = bit_unset.join(bit_set.hint("shuffle_merge"), join_keys)
    smaller_value = F.col("variant").bitwiseXOR(wildcard)
    return matched_variants.select(
        "mask", smaller_value.alias("value"), F.col("variant").alias("other")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two fingerprint blocks and yield a spanning forest of the matches."""
    for batch in batches:
        comparison_counts = list_lengths(batch["members"]) * list_lengths(
            batch["others"]
        )
        for row_slice in slice_by_size(comparison_counts, _COMPARISON_BATCH_SIZE):
            left_blocks = batch["members"][row_slice]
            right_blocks = batch["others"][row_slice]
            left_sizes = list_lengths(left_blocks)
            right_sizes = list_lengths(right_blocks)
            pair_counts = np.repeat(right_sizes, left_sizes)
            right_offsets = np.repeat(
                offsets(right_sizes)[:-1], left_sizes * right_sizes
            )
            left = np.repeat(left_blocks.flatten().to_numpy(), pair_counts)
            right = right_blocks.flatten().to_numpy()[
                right_offsets + positions_within_runs(pair_counts)
            ]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            nodes, endpoints = np.unique(
                np.append(left[is_match], right[is_match]), return_inverse=True
            )
            roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
            )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build ``(node, other)`` edges with the same components as the full near-duplicate graph.

    A segment value shared by more than ``block_size`` fingerprints is salted into several blocks.
    """
    segment_keys = ["mask", "value"]
    segments = _explode_segments(distinct_fingerprints, max_distance)
    segment_values = settle(
        segments.groupBy(*segment_keys).agg(
            F.ceil(F.count("*") / block_size).alias("n")
        )
    )
    blocks = settle(
        segments.join(segment_values, segment_keys)
        .groupBy(*segment_keys, F.pmod(F.xxhash64("fingerprint"), "n").alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    self_pairs = segment_values.select(*segment_keys, F.col("value").alias("other"))
    other_blocks = blocks.toDF("mask", "other", "other_block", "others")
    is_cross_block = (F.col("value") != F.col("other")) | (
        F.col("block") < F.col("other_block")
    )
    is_within_block = (F.col("block") == F.col("other_block")) & (F.size("members") > 1)
    block_pairs = (
        _find_one_bit_pairs(segment_values)
        .unionByName(self_pairs)
        .join(blocks, segment_keys)
        .join(other_blocks, ["mask", "other"])
        .filter(is_cross_block | is_within_block)
    )
    return (
        block_pairs.repartition(*segment_keys, "other", "block", "other_block")
        .select("members", "others")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node long, other long",
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Add ``component``, the smallest connected fingerprint, to :func:`compute_fingerprints` rows."""
    if not 0 <= max_distance < _BITS or shingle_words < 1:
        raise ValueError(
            f"the distance must be under {_BITS} bits, and a shingle needs a word"
        )
    fingerprints = settle(compute_fingerprints(docs, shingle_words, id_col, text_col))
    edges = settle(
        build_fingerprint_edges(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of every input row.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_distance`` bits
    apart. ASCII letters are lowercased, a text shorter than a shingle forms one shingle, and tied
    bits are 0. Null and blank texts have fingerprint 0 and are matched normally; long texts are not
    truncated. Duplicate rows share a group. Rows with null ids are grouped too, and ``component_id``
    is null only if every id in the group is null. Empty input gives an empty result.
    """
    doc_components = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    component_ids = doc_components.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    return lookup_join(doc_components, component_ids, ["component"]).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def _find_duplicate_keys(doc_components: DataFrame) -> DataFrame:
    """Return each ``DOCUMENT_KEY`` with rows to drop; ``stays`` marks a group representative's key."""
    representatives = settle(
        doc_components.groupBy("component")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("members")
        )
        .filter(F.col("members") > 1)
    )
    return (
        doc_components.join(broadcast_if_small(representatives), "component")
        .groupBy(
            *DOCUMENT_KEY, (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays")
        )
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    row content, and exact duplicates collapse to a single row. As long as the duplicate keys are
    few enough to broadcast, the text of other rows is not shuffled.
    """
    duplicate_keys = settle(
        _find_duplicate_keys(
            _assign_components(docs, shingle_words, max_distance, id_col, text_col)
        )
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *document_key(id_col, text_col)
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti"
    )
    deduplicated_docs = (
        lookup_join(
            keyed_docs,
            broadcast_if_small(duplicate_keys.filter("stays")),
            DOCUMENT_KEY,
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unique_docs.unionByName(deduplicated_docs).select("row.*")
