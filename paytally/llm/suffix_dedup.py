"""Substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

The LPF of a position is the length of the longest string starting there that also starts earlier.
In suffix order, the best earlier match is one of the two nearest suffixes with a smaller position
(Crochemore and Ilie, 2008). Where the LPF reaches ``min_length``, those bytes are a duplicate.

The suffix array of a corpus is too large for one task, so it is built in buckets. Each suffix is
bucketed by its anchor (minimizer): the substring of its first ``min_length`` bytes whose leading
n-gram has the lowest hash. Suffixes with the same ``min_length``-byte prefix therefore share an
anchor. Adjacent suffixes usually do too, so each run of them is shuffled as a single piece of
text. An anchor that occurs only once cannot produce a match, so its text is not sent to a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    slice_by_size,
    byte_lengths,
    split_bytes,
    concat_bytes,
    offsets,
    positions_within_runs,
)
from paytally.llm.columns import DOCUMENT_KEY, document_key, let, text_or_empty
from paytally.llm.staging import settle, materialise_result

MIN_LENGTH = 100
BUCKET_SUFFIXES = 250_000

_SUFFIXES_PER_BATCH = 32_000
_SPANS_PER_BATCH = 100
_POSITION_MASK = np.uint64(2**32 - 1)
_SORT_BATCH_BYTES = 6 << 20
_COMPARE_BATCH_BYTES = 256 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_RUNS_SCHEMA = (
    "key_id long, key_text long, anchor long, start int, suffixes int, occurrences int"
)
_SPANS_SCHEMA = "key_id long, key_text long, start int, suffixes int, repeated boolean, piece binary"


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true where a value differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_anchors(
    data: np.ndarray, boundaries: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions and anchor hashes at each anchor change and at ``boundaries``."""
    width = max(1, min_length * 3 // 10)
    ngram_size = min(8, 2 ** (width.bit_length() - 1))
    ngram_hashes = (
        np.ndarray(len(data) - ngram_size + 1, f"<u{ngram_size}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    # Pack the position into the low bits so that the minimum breaks hash ties by leftmost position.
    packed = ngram_hashes[: len(data) - width + 1] & ~_POSITION_MASK
    packed |= np.arange(len(packed), dtype=np.uint64)
    minimizers = _sliding_minimum(packed, min_length - width + 1)
    is_start = _differs_from_previous(minimizers)
    is_start[boundaries] = True
    starts = np.flatnonzero(is_start)

    positions = (minimizers[starts] & _POSITION_MASK).astype(np.intp)
    hashes = np.uint64(0)
    for offset in (*range(0, width - ngram_size, ngram_size), width - ngram_size):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER + ngram_hashes[
            positions + offset
        ]
    return starts, hashes.view(np.int64)


def _iter_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, min_length: int
) -> Iterator[tuple]:
    """Yield runs of suffixes sharing an anchor: document index, anchor, start, size, occurrences."""
    edges = np.union1d(bounds, bounds[1:] - min_length + 1)
    for offset in range(0, len(data) - min_length + 1, _SUFFIXES_PER_BATCH):
        end = min(offset + _SUFFIXES_PER_BATCH, len(data) - min_length + 1)
        batch_edges = edges[slice(*np.searchsorted(edges, [offset, end]))] - offset
        starts, anchors = _find_anchors(
            data[offset : end + min_length - 1], batch_edges, min_length
        )
        starts += offset
        doc_idx = np.searchsorted(bounds, starts, side="right") - 1
        long_enough = starts + min_length <= bounds[doc_idx + 1]
        runs = np.flatnonzero(
            _differs_from_previous(anchors)
            | _differs_from_previous(2 * doc_idx + long_enough)
        )
        sizes = np.diff(starts[runs], append=end)
        occurrences = np.diff(runs, append=len(starts))
        columns = (
            doc_idx[runs],
            anchors[runs],
            starts[runs] - bounds[doc_idx[runs]],
            sizes,
            occurrences,
        )
        yield tuple(column[long_enough[runs]] for column in columns)


def _iter_run_batches(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = offsets(byte_lengths(batch["data"]))
        runs = _iter_anchor_runs(concat_bytes(batch["data"]), bounds, min_length)
        while chunks := list(islice(runs, _SPANS_PER_BATCH)):
            doc_idx, anchors, *int_columns = map(np.concatenate, zip(*chunks))
            columns = [
                *batch.select(DOCUMENT_KEY).take(doc_idx),
                anchors,
                *map(np.int32, int_columns),
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY, "anchor", "start", "suffixes", "occurrences"]
            )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sorted indices into ``starts`` and the longest-common-prefix (LCP) array, which
    holds the length of the prefix each suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel())
    lcp = np.zeros(len(order), np.int32)
    batch_size = _COMPARE_BATCH_BYTES // depth + 1
    for offset in range(0, len(order) - 1, batch_size):
        rows = prefixes[starts[order[offset : offset + batch_size + 1]]]
        mismatches = np.ones((len(rows) - 1, depth + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
        lcp[offset + 1 : offset + len(rows)] = mismatches.argmax(axis=1)
    return order, lcp


def _lcp_with_previous_smaller(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorised pointer jumping: each suffix skips the entries its candidate already skipped.
    """
    candidates = np.arange(-1, len(order) - 1)
    lcp = lcp.copy()
    active = np.flatnonzero((lcp > 0) & (order[candidates] > order))
    while len(active):
        skipped = candidates[active]
        lcp[active] = min_lcp = np.minimum(lcp[active], lcp[skipped])
        candidates[active] = next_candidates = candidates[skipped]
        active = active[(min_lcp > 0) & (order[next_candidates] > order[active])]
    return lcp


def longest_previous_factors(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute the LPF of each position from :func:`build_suffix_array`, capped at its depth."""
    left_lcp = _lcp_with_previous_smaller(order, lcp)
    right_lcp = _lcp_with_previous_smaller(order[::-1], np.append(0, lcp[:0:-1]))[::-1]
    lpf = np.empty(len(order), np.int32)
    lpf[order] = np.maximum(left_lcp, right_lcp)
    return lpf


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch], suffixes_per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by bucket so that no bucket spans multiple batches."""
    remainder = None
    for batch in batches:
        pieces = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(
            _differs_from_previous(pieces["bucket"].to_numpy())
        )
        sizes = np.diff(offsets(pieces["suffixes"].to_numpy())[bucket_starts])
        for buckets in slice_by_size(sizes, suffixes_per_batch):
            yield pieces[bucket_starts[buckets.start] : bucket_starts[buckets.stop]]
        remainder = pieces[bucket_starts[-1] :]
    if remainder is not None:
        yield remainder


def _find_repeats_in_batch(pieces: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the ``repeated`` suffix spans, plus the unresolved spans from salted buckets."""
    sort_keys = np.stack(
        [pieces[name].to_numpy() for name in ("start", *reversed(DOCUMENT_KEY))]
    )
    order = np.lexsort(sort_keys)
    pieces = pieces.take(
        order[np.append(True, np.diff(sort_keys[:, order]).any(axis=0))]
    )

    data = concat_bytes(pieces["piece"])
    counts = pieces["suffixes"].to_numpy()
    piece_idx = np.repeat(np.arange(len(pieces)), counts)
    offset_in_piece = positions_within_runs(counts)
    starts = offsets(byte_lengths(pieces["piece"]))[piece_idx] + offset_in_piece
    # Exclude duplicate pieces from the sort: their suffixes all match those of the first copy.
    piece_codes = pieces["piece"].dictionary_encode().indices.to_numpy()
    needs_sort = np.repeat(
        _differs_from_previous(np.maximum.accumulate(piece_codes)), counts
    )
    lpf = np.full(len(starts), min_length, np.int32)
    lpf[needs_sort] = longest_previous_factors(
        *build_suffix_array(data, starts[needs_sort], min_length)
    )
    is_repeated = lpf >= min_length

    span_starts = np.flatnonzero(
        _differs_from_previous(is_repeated) | (offset_in_piece == 0)
    )
    sizes = np.diff(span_starts, append=len(piece_idx))
    should_emit = (
        is_repeated[span_starts]
        | pieces["split"].to_numpy(zero_copy_only=False)[piece_idx[span_starts]]
    )
    span_starts = span_starts[should_emit]
    sizes = sizes[should_emit]
    lengths = np.where(is_repeated[span_starts], 0, sizes + min_length - 1)
    unresolved_bytes = data[
        np.repeat(starts[span_starts], lengths) + positions_within_runs(lengths)
    ]
    source_pieces = pieces.select([*DOCUMENT_KEY, "start"]).take(piece_idx[span_starts])
    return pa.record_batch(
        {
            **{name: source_pieces[name] for name in DOCUMENT_KEY},
            "start": (
                source_pieces["start"].to_numpy() + offset_in_piece[span_starts]
            ).astype(np.int32),
            "suffixes": sizes.astype(np.int32),
            "repeated": is_repeated[span_starts],
            "piece": split_bytes(unresolved_bytes, offsets(lengths)),
        }
    )


def _find_repeats_by_bucket(pieces: DataFrame, min_length: int) -> DataFrame:
    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches, _SORT_BATCH_BYTES // min_length):
            yield _find_repeats_in_batch(batch, min_length)

    return (
        pieces.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_repeats, _SPANS_SCHEMA)
    )


def _build_candidate_pieces(
    texts: DataFrame, min_length: int, bucket_suffixes: int
) -> DataFrame:
    """Extract the text of each run whose anchor recurs, salting hot anchors across buckets."""
    runs = texts.mapInArrow(
        partial(_iter_run_batches, min_length=min_length), _RUNS_SCHEMA
    )
    repeated_anchors = settle(
        runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("suffixes").alias("suffixes"),
        )
        .filter(F.col("occurrences") > 1)
        .select("anchor", F.ceil(F.col("suffixes") / bucket_suffixes).alias("buckets"))
    )
    bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "buckets")
    ).alias("bucket")
    run_struct = F.struct(
        "start", "suffixes", bucket, (F.col("buckets") > 1).alias("split")
    )
    candidates = settle(
        runs.join(repeated_anchors, "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(run_struct).alias("runs"))
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "piece", data.substr(run.start + 1, run.suffixes + (min_length - 1))
            ),
        )

    return texts.join(candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, F.inline(let(F.col("data"), extract_pieces))
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``start`` and ``suffixes`` for spans with LPF >= ``min_length``.

    First occurrences within a salted bucket get a second pass, bucketed by their full prefix.
    Each salted bucket contributes one suffix per prefix, so duplicate groups stay small.
    """
    first_pass = settle(
        _find_repeats_by_bucket(
            _build_candidate_pieces(texts, min_length, bucket_suffixes), min_length
        )
    )
    prefix = F.col("piece").substr(F.col("step") + 1, F.lit(min_length))
    unresolved = (
        first_pass.filter(~F.col("repeated"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1)))
        .select(
            *DOCUMENT_KEY,
            (F.col("start") + F.col("step")).alias("start"),
            F.lit(1).alias("suffixes"),
            F.xxhash64(prefix).alias("bucket"),
            F.lit(False).alias("split"),
            prefix.alias("piece"),
        )
    )
    return first_pass.unionByName(
        _find_repeats_by_bucket(unresolved, min_length)
    ).filter("repeated")


def _compute_removal_ranges(
    texts: DataFrame, min_length: int, bucket_suffixes: int
) -> DataFrame:
    """Return ``start`` and ``end`` arrays of merged byte ranges to remove per ``DOCUMENT_KEY``."""
    end = F.col("start") + F.col("suffixes") + (min_length - 1)
    spans_by_doc = (
        _find_repeated_spans(texts, min_length, bucket_suffixes)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", end.alias("end")))).alias(
                "spans"
            )
        )
    )
    # Spans share no suffixes, so sorting by start also sorts by end and only adjacent spans merge.
    spans = F.col("spans")
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1).end < span.start)
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return spans_by_doc.select(
        *DOCUMENT_KEY, start_spans.start.alias("start"), end_spans.end.alias("end")
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by id, then by offset. Matches may overlap but never cross documents.
    For each input row, returns ``n_bytes``, the merged ``removed`` ranges (``start``, exclusive
    ``end``) and the ``kept`` bytes, which may include partial UTF-8 characters. ``kept_text`` is
    the same bytes with partial characters replaced by U+FFFD.

    Null and empty texts keep zero bytes, and long texts are not truncated. Null ids sort last.
    Different texts with the same id are ordered by hash. Exact duplicate rows are treated as one
    document and all get the same result. An empty input returns an empty result.
    ``bucket_suffixes`` limits memory per task and does not affect the result.
    """
    keyed_docs = docs.select(
        *document_key(id_col, text_col),
        F.col(id_col).alias("id"),
        text_or_empty(text_col).cast("binary").alias("data"),
    )
    compute_ranges = partial(
        _compute_removal_ranges, keyed_docs.drop("id"), min_length, bucket_suffixes
    )
    removal_ranges = materialise_result(docs.sparkSession, compute_ranges)

    def extract_retained_segments(data: Column) -> Column:
        return F.zip_with(
            F.array_prepend("end", 0),
            F.array_append("start", F.length(data)),
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    docs_with_ranges = keyed_docs.join(
        removal_ranges, DOCUMENT_KEY, "left"
    ).withColumns({name: F.coalesce(name, F.array()) for name in ("start", "end")})
    return docs_with_ranges.withColumn(
        "kept", F.concat_ws("", let(F.col("data"), extract_retained_segments))
    ).select(
        F.col("id").alias(id_col),
        F.length("data").cast("long").alias("n_bytes"),
        F.arrays_zip("start", "end").alias("removed"),
        F.col("kept").cast("binary").alias("kept"),
        F.make_valid_utf8("kept").alias("kept_text"),
    )
