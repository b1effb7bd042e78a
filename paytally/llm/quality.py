"""Quality filters that compare each document with the profile of its language.

Two histograms per document, character classes and the language's most frequent words, are compared
with the language profile by Jensen-Shannon distance. All-caps text, symbol-heavy text, menus and
keyword lists have large distances. All logic uses DataFrame expressions, and no text is shuffled
unless the profile table is too large for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.columns import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    let,
    map_sliding_windows,
    spaced,
    text_or_empty,
    total,
    split_words,
)
from paytally.llm.staging import settle, materialise_result
from paytally.operators.selection import top_per_group

COMMON_WORDS = 20
SYMBOLS = "#*$%&|<>"

# A character belongs to the first matching class; unmatched characters form an extra, final class.
CHARACTER_CLASSES = {
    "white space": ASCII_WHITESPACE,
    "lower case or caseless": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper case": r"\p{L}",
    "digit": r"\p{N}",
    "markup": SYMBOLS,
    "symbol": r"\p{S}",
    "punctuation": r"\p{P}",
}

_REPEAT_WIDTH = 8
_SHARE_SCALE = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for dropping a document. Histograms with too few samples are skipped as noisy."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars_judged: int = 200
    max_class_distance: float = 0.18
    min_words_judged: int = 100
    max_word_distance: float = 0.32


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the distance between two histograms, from 0 to 1, or null if either is empty."""

    def normalise(histogram: Column) -> Column:
        return let(
            total(histogram, "double"),
            lambda total_count: F.transform(
                histogram, lambda count: F.try_divide(count, total_count)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    bin_divergences = F.zip_with(
        let(counts, normalise),
        let(other_counts, normalise),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(total(bin_divergences, "double")) / 2)


def class_histogram(text: Column) -> Column:
    """Count characters per class, assigning each character to the first class it matches."""

    def count_removed(
        remaining: Column, removers: list[Callable[[Column], Column]]
    ) -> Column:
        if not removers:
            return F.array(F.length(remaining))
        return let(
            removers[0](remaining),
            lambda stripped: F.array_prepend(
                count_removed(stripped, removers[1:]),
                F.length(remaining) - F.length(stripped),
            ),
        )

    def make_remover(char_class: str) -> Callable[[Column], Column]:
        return lambda remaining: F.regexp_replace(remaining, f"[{char_class}]+", "")

    def merge_fast_path_counts(counts: Column) -> Column:
        return F.concat(
            F.array(counts[0] + counts[2], counts[1] + counts[3]),
            F.slice(counts, 5, F.size(counts)),
        )

    # Spaces and a-z make up most of the first two classes and of the text, and are cheap to remove.
    fast_path = [
        lambda remaining: F.replace(remaining, F.lit(" ")),
        make_remover("a-z"),
    ]
    return let(
        count_removed(
            text, [*fast_path, *map(make_remover, CHARACTER_CLASSES.values())]
        ),
        merge_fast_path_counts,
    )


def word_histogram(all_words: Column, common_words: Column) -> Column:
    """Count occurrences of each common word, with a final bin for all other words.

    Each common word is encoded as one character, since characters are much faster to count.
    """

    def encode_words(max_word_bytes: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return F.when(
                F.octet_length(word) <= max_word_bytes,
                F.char(F.array_position(common_words, word)),
            )

        return F.replace(
            F.concat_ws("", F.transform(all_words, encode_word)), F.char(F.lit(0))
        )

    def count_words(encoded: Column, size: Column) -> Column:
        counts = F.transform(
            common_words,
            lambda _, i: size - F.length(F.replace(encoded, F.char(i + 1))),
        )
        return F.array_append(counts, F.size(all_words) - size)

    max_word_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    return let(
        let(max_word_bytes, encode_words),
        lambda encoded: let(F.length(encoded), partial(count_words, encoded)),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count words covered by a repeated n-gram. A hash pre-check skips the sort for most texts."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_added_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WIDTH))

        return total(F.transform(starts, count_added_words))

    def double_hash_width(hashes: Column, width: int) -> Column:
        def combine_halves(halves: Column) -> Column:
            right_halves = F.slice(halves, width + 1, F.size(halves))
            return F.zip_with(
                halves, right_halves, lambda a, b: F.shiftleft(a, width).bitwiseXOR(b)
            )

        return let(hashes, combine_halves)

    # Hash 1, 2, 4 and then 8 words. Incomplete trailing n-grams are null: one distinct value in all.
    hashes = reduce(
        double_hash_width,
        (1, 2, 4),
        F.transform(all_words, lambda word: F.xxhash64(word)),
    )
    may_repeat = F.size(F.array_distinct(hashes)) <= F.size(all_words) - (
        _REPEAT_WIDTH - 1
    )
    ngrams = F.transform(
        map_sliding_windows(all_words, _REPEAT_WIDTH, spaced),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )
    starts = let(F.sort_array(ngrams), find_repeated_starts)
    return F.when(may_repeat, let(starts, count_covered_words)).otherwise(0)


def _select_language_and_text(
    docs: DataFrame, text_col: str, lang_col: str, *extra_cols: Column
) -> DataFrame:
    language = text_or_empty(lang_col).alias("language")
    text = text_or_empty(text_col).alias("text")
    return docs.select(language, text, *extra_cols)


def _compute_median_class_shares(class_counts: DataFrame) -> DataFrame:
    """Compute each character class's median share per language from the ``classes`` histograms.

    The median is robust to a minority of outliers. Rounding the shares bounds its aggregation state.
    """
    with_totals = class_counts.withColumn("size", total(F.col("classes")))
    medians = [
        F.median(F.round(F.try_divide(F.col("classes")[i], "size") * _SHARE_SCALE))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    return settle(
        with_totals.groupBy("language").agg(F.array(*medians).alias("usual_classes"))
    )


def _compute_common_words(texts: DataFrame) -> DataFrame:
    """Compute each language's ``common_words`` and their histogram, breaking ties alphabetically."""

    def aggregate_top_words() -> DataFrame:
        occurrences = texts.select(
            "language", F.explode(split_words(F.col("text"))).alias("word")
        )
        word_counts = settle(
            occurrences.groupBy("language", "word").agg(F.count("*").alias("uses"))
        )
        top_words = (
            top_per_group(
                word_counts, ["language"], [F.desc("uses"), "word"], COMMON_WORDS
            )
            .groupBy("language")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("position", "word", "uses"))
                ).alias("top")
            )
        )
        language_totals = word_counts.groupBy("language").agg(
            F.sum("uses").alias("all_uses")
        )
        other_count = F.col("all_uses") - total(F.col("top.uses"))
        return top_words.join(language_totals, "language").select(
            "language",
            F.col("top.word").alias("common_words"),
            F.array_append("top.uses", other_count).alias("usual_words"),
        )

    return materialise_result(texts.sparkSession, aggregate_top_words)


def build_language_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Build a reference profile per ``language``, for use in evaluating another corpus.

    All documents are included, and a null language is treated as ``""``.
    """
    texts = _select_language_and_text(docs, text_col, lang_col)
    class_counts = texts.withColumn("classes", class_histogram(F.col("text")))
    return settle(
        _compute_median_class_shares(class_counts).join(
            _compute_common_words(texts), "language", "left"
        )
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Compute all metrics that need ``text``. Rows must include their language's word profile."""
    text, classes = F.col("text"), F.col("classes")
    features = texts.withColumns(
        {"words": split_words(text), "classes": class_histogram(text)}
    )
    count_by_class = {name: classes[i] for i, name in enumerate(CHARACTER_CLASSES)}
    counts = {
        "n_words": F.size("words"),
        "word_chars": total(classes) - count_by_class["white space"],
        "n_symbols": count_by_class["markup"],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_ngram_words(F.col("words")),
    }
    doc_word_counts = word_histogram(F.col("words"), F.col("common_words"))
    return features.select(
        "id",
        "language",
        "classes",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        jensen_shannon_distance(doc_word_counts, F.col("usual_words")).alias("by_word"),
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return counts, distances and a ``kept`` flag for every input row, including duplicates.

    ``profiles`` comes from :func:`build_language_profiles` and defaults to the profiles of ``docs``.
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. ``class_distance`` and ``word_distance`` are null, and their checks are skipped, if the
    document is below their minimum length or ``profiles`` lacks its language. A value equal to its
    threshold passes. Texts are never truncated, and empty input gives an empty result.
    """
    texts = _select_language_and_text(
        docs, text_col, lang_col, F.col(id_col).alias("id")
    )
    metrics = settle(
        _compute_text_metrics(
            texts.join(profiles or _compute_common_words(texts), "language", "left")
        )
    )
    with_profiles = metrics.join(
        profiles or _compute_median_class_shares(metrics), "language", "left"
    )

    n_words = F.col("n_words")
    classes = F.col("classes")
    class_distance = jensen_shannon_distance(classes, F.col("usual_classes"))
    class_distance = F.when(
        total(classes) >= thresholds.min_chars_judged, class_distance
    )
    word_distance = F.when(n_words >= thresholds.min_words_judged, F.col("by_word"))
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_outlier = (class_distance > thresholds.max_class_distance) | (
        word_distance > thresholds.max_word_distance
    )
    return with_profiles.select(
        F.col("id").alias(id_col),
        *metrics.drop("id", "language", "classes", "by_word").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_outlier.eqNullSafe(True)).alias("kept"),
        class_distance.alias("class_distance"),
        word_distance.alias("word_distance"),
    )
