"""Benchmark decontamination: find short test items inside documents of any length.

Jaccard similarity is unsuitable because an item covers only a tiny part of a long document.
Matching uses containment instead: the fraction of an item's word shingles found in a document.
Items are bucketed by size, and each gets a bottom-k MinHash sketch, with k slightly above the
number of missing shingles allowed for the bucket's largest item. A document that contains the item
must therefore match part of the sketch, so there are no false negatives. Candidates are verified
against the actual shingles. The implementation uses only DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    map_sliding_windows,
    spaced,
    extract_terms,
    text_or_empty,
)
from paytally.llm.staging import broadcast_if_small, settle

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

_EXTRA_HASHES = 2


def _build_shingles(text: Column, shingle_words: int) -> Column:
    return map_sliding_windows(extract_terms(text), shingle_words, spaced)


def _max_missing_shingles(num_shingles: Column, threshold: float) -> Column:
    """Return how many shingles a match may lack, using decimals to keep the boundary exact."""
    return num_shingles - F.ceil(num_shingles * F.lit(threshold).cast("decimal(10,9)"))


def sketch_items(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``minhash`` values of each ``item`` and the hits required to match (``needs``).

    Shingles shared by several items rank after unique ones, which keeps question templates out of
    the sketches. Otherwise a template would pair all its items with every page that quotes it.
    """
    hashed = item_shingles.select(
        "item", "size", F.xxhash64("shingle").alias("minhash")
    )
    items_per_hash = settle(hashed.groupBy("minhash").agg(F.count("*").alias("items")))
    size_bucket = F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("long")
    sketch_size = F.least(
        "size", _max_missing_shingles(size_bucket, threshold) + _EXTRA_HASHES
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "minhash"))
    return (
        hashed.join(items_per_hash, "minhash")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= sketch_size)
        .select(
            "minhash",
            "item",
            (sketch_size - _max_missing_shingles(F.col("size"), threshold)).alias(
                "needs"
            ),
        )
    )


def _find_contained_items(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Pair each document's ``DOCUMENT_KEY`` and ``id`` with every ``item_id`` it contains."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    items = items.select("item_id", text_or_empty("text").alias("text")).distinct()
    item_texts = settle(
        items.select("text")
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    distinct_shingles = F.array_distinct(_build_shingles(F.col("text"), shingle_words))
    item_shingles = item_texts.withColumn(
        "size", F.size(distinct_shingles).cast("long")
    ).select("item", "size", F.explode(distinct_shingles).alias("shingle"))
    sketches = broadcast_if_small(settle(sketch_items(item_shingles, threshold)))

    candidates = settle(
        texts.select(
            *DOCUMENT_KEY,
            F.explode(_build_shingles(F.col("text"), shingle_words)).alias("shingle"),
        )
        .select(*DOCUMENT_KEY, F.xxhash64("shingle").alias("minhash"))
        .join(sketches, "minhash")
        .groupBy(*DOCUMENT_KEY, "item", "needs")
        .agg(F.count("*").alias("hits"))
        .filter(F.col("hits") >= F.col("needs"))
        .select(*DOCUMENT_KEY, "item")
    )

    # Keep only shingles that occur in some item, to reduce the shuffle for long documents.
    item_hashes = settle(
        item_shingles.select(F.xxhash64("shingle").alias("hash")).distinct()
    )
    doc_shingles = (
        texts.join(broadcast_if_small(candidates), DOCUMENT_KEY, "left_semi")
        .select(*DOCUMENT_KEY, "id", F.explode(distinct_shingles).alias("shingle"))
        .join(
            broadcast_if_small(item_hashes),
            F.xxhash64("shingle") == F.col("hash"),
            "left_semi",
        )
    )
    return (
        candidates.join(item_shingles, "item")
        .join(doc_shingles, [*DOCUMENT_KEY, "shingle"])
        .groupBy(*DOCUMENT_KEY, "id", "item", "size")
        .agg(F.count_distinct("shingle").alias("shared"))
        .filter(
            F.col("size") - F.col("shared")
            <= _max_missing_shingles(F.col("size"), threshold)
        )
        .join(item_texts.join(items, "text").select("item", "item_id"), "item")
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        *document_key(id_col, text_col),
        F.col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) it contains.

    ``containment`` is ``shared_shingles / item_shingles`` and is at least ``threshold``.
    Case and punctuation are ignored. Texts on either side that are null, empty or shorter than a
    shingle never match, and either input may be empty. Duplicate rows yield each pair once, items
    with identical text are all reported, and null ids are preserved.
    """
    matches = _find_contained_items(
        _select_keyed_texts(docs, id_col, text_col), items, shingle_words, threshold
    )
    return matches.select(
        F.col("id").alias(id_col),
        "item_id",
        F.col("shared").alias("shared_shingles"),
        F.col("size").alias("item_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination` and return the rest unchanged."""
    matches = _find_contained_items(
        _select_keyed_texts(docs, id_col, text_col), items, shingle_words, threshold
    )
    contaminated_keys = broadcast_if_small(settle(matches.select(*DOCUMENT_KEY)))
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *document_key(id_col, text_col)
    )
    return keyed_docs.join(contaminated_keys, DOCUMENT_KEY, "left_anti").select("row.*")
