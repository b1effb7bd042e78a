"""A hidden Markov language model with Baum-Welch training and scaled forward algorithm scoring.

Each of the most frequent words has its own emission symbol. All others share a rare-word symbol,
whose probability is divided among them using exact corpus counts with add-one smoothing. The model
therefore covers the full vocabulary, while the broadcast parameters have a fixed size.

The corpus is tokenised once into blocks of a few megabytes, each with its own dictionary.
Training passes read the blocks without a shuffle. Counts are joined to each word once per block
rather than once per occurrence, so frequent words do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    slice_by_size,
    byte_lengths,
    list_lengths,
    offsets,
    positions_within_runs,
    sum_runs,
)
from paytally.llm.columns import text_or_empty
from paytally.llm.staging import broadcast_object, settle
from paytally.session import temporary_settings
from paytally.storage.scratch import temporary_stages

# Cannot collide with a real word, because A-Z are lowercased in the input.
END_TOKEN = "END"
BLOCK_BYTES = 8 << 20

_PRIOR_WEIGHT = 0.05
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
# Words are unique within a block, so Parquet dictionary encoding would only add overhead.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class HmmParameters:
    """The ``initial``, ``transition`` and ``emission`` probabilities of an HMM.

    ``emission`` has a column per state, a row per word in ``common`` and a last row for rare words.
    """

    common: pa.Array
    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.common))

    def symbols(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.common).fill_null(len(self.common)).to_numpy()


@dataclass(frozen=True)
class MarkovModel:
    """Trained HMM parameters (``chain``) and training word counts (``word``, ``uses``)."""

    chain: HmmParameters
    vocabulary: DataFrame
    tokens: int
    distinct_words: int
    rare_tokens: int


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack sequences, sorted longest first, in time-major order so each step can be vectorised.

    Returns the number of active sequences at each time step and the packed index of each token.
    """
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        active_counts,
        offsets(active_counts)[positions_within_runs(lengths)] + sequence_ids,
    )


def _forward(
    params: HmmParameters, symbols: np.ndarray, active_counts: np.ndarray, dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each time step's filtered state probabilities and conditional token probabilities.

    State probabilities are scaled to sum to one, which prevents underflow on long texts.
    """
    emission = np.array(params.emission.T, dtype, order="C")
    transition_t = np.array(params.transition.T, dtype, order="C")
    predicted = params.initial.astype(dtype)[:, None]
    ones = np.ones(len(transition_t), dtype)
    for start, end in pairwise(offsets(active_counts).tolist()):
        # Symbols are always in range; "clip" is only used to skip bounds checking.
        alpha = emission.take(symbols[start:end], axis=1, mode="clip")
        alpha *= predicted[:, : end - start]
        token_probs = ones.dot(alpha)
        alpha /= token_probs
        predicted = transition_t.dot(alpha)
        yield alpha, token_probs


def _compute_block_counts(
    params: HmmParameters, symbols: np.ndarray, active_counts: np.ndarray
) -> np.ndarray:
    """Stack expected initial, transition and emission counts in that order, a column per state."""
    state_probs = [
        alpha for alpha, _ in _forward(params, symbols, active_counts, np.float32)
    ]
    transition = params.transition.astype(np.float32)
    transition_weights = np.zeros_like(params.transition)
    transition_t = transition.T.copy()
    # Backward pass: smooth each step in place using the next step's posterior/predicted ratio.
    for next_probs, current_probs in pairwise(reversed(state_probs)):
        active_probs = current_probs[:, : next_probs.shape[1]]
        posterior_ratio = next_probs / transition_t.dot(active_probs)
        transition_weights += active_probs.dot(posterior_ratio.T)
        active_probs *= transition.dot(posterior_ratio)
    emission_counts = [
        np.bincount(symbols, weights, len(params.emission))
        for weights in np.hstack(state_probs)
    ]
    return np.vstack(
        [
            state_probs[0].sum(axis=1),
            transition_weights * params.transition,
            np.transpose(emission_counts),
        ]
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def to_list_row(values) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    for batch in batches:
        # Group texts of similar length to reduce the number of time steps per block.
        sizes = byte_lengths(batch["text"]) + len(END_TOKEN)
        size_order = np.argsort(sizes, kind="stable")
        for block_slice in slice_by_size(sizes[size_order], block_bytes):
            docs = batch.take(size_order[block_slice])
            terminated_texts = pc.binary_join_element_wise(
                pc.ascii_lower(docs["text"]), END_TOKEN, " "
            )
            sequences = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(terminated_texts)
            )
            longest_first = np.argsort(-list_lengths(sequences), kind="stable")
            docs = docs.take(longest_first)
            sequences = sequences.take(longest_first)
            lengths = list_lengths(sequences)
            tokens = sequences.flatten().dictionary_encode()
            word_indices = tokens.indices.to_numpy()
            train_mask = np.repeat(
                ~docs["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            yield pa.record_batch(
                {
                    "ids": to_list_row(docs["id"]),
                    "held_out": to_list_row(docs["held_out"]),
                    "lengths": to_list_row(lengths),
                    "words": to_list_row(tokens.dictionary),
                    "uses": to_list_row(
                        np.bincount(
                            word_indices[train_mask], minlength=len(tokens.dictionary)
                        )
                    ),
                    "slots": pa.array([word_indices.astype("<i4").tobytes()]),
                }
            )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield each block's tokens as dictionary indices, with its other columns keyed by name."""
    for batch in batches:
        list_columns = batch.drop_columns("slots")
        for i, index_bytes in enumerate(batch["slots"]):
            block = {
                name: list_columns[name][i].values for name in list_columns.column_names
            }
            yield np.frombuffer(index_bytes.as_buffer(), "<i4"), block


def tokenise_corpus(
    docs: DataFrame,
    held_out: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialise documents as token blocks: ASCII-lowercased words followed by ``END_TOKEN``.

    A null or blank text yields only the end token, and an oversized text gets its own block.
    All rows are kept, including duplicates and those with null ids. Rows where ``held_out`` is
    true are scored but excluded from training; null is treated as false.
    """
    input_df = docs.select(
        F.col(id_col).alias("id"),
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
        text_or_empty(text_col).alias("text"),
    )
    schema = (
        f"ids array<{input_df.schema['id'].dataType.simpleString()}>, held_out array<boolean>, "
        "lengths array<int>, words array<string>, uses array<long>, slots binary"
    )
    blocks = input_df.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes), schema
    )
    with temporary_settings(docs.sparkSession, _PARQUET_WRITE_OPTIONS):
        return settle(blocks.withColumn("block", F.monotonically_increasing_id()))


def _normalise_counts(counts: np.ndarray, axis: int = 0) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def materialise_training_steps(corpus: DataFrame, params: HmmParameters) -> DataFrame:
    """Materialise each block's training symbols in time-major order for reuse across passes."""
    broadcast_params = broadcast_object(corpus.sparkSession, params)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_indices, block in _iter_blocks(batches):
            lengths = block["lengths"].to_numpy()
            train_mask = ~block["held_out"].to_numpy(zero_copy_only=False)
            if train_mask.any():
                active_counts, packed_indices = _pack_sequences(lengths[train_mask])
                word_symbols = broadcast_params.value.symbols(block["words"])
                packed_symbols = np.empty(
                    len(packed_indices), broadcast_params.value.symbol_type
                )
                packed_symbols[packed_indices] = word_symbols[
                    word_indices[train_mask.repeat(lengths)]
                ]
                columns = {
                    "symbols": packed_symbols,
                    "running": active_counts.astype("<i4"),
                }
                yield pa.record_batch(
                    {name: [values.tobytes()] for name, values in columns.items()}
                )

    blocks = corpus.select("slots", "words", "lengths", "held_out")
    return settle(blocks.mapInArrow(pack_blocks, "symbols binary, running binary"))


def compute_expected_counts(
    packed_blocks: DataFrame, params: HmmParameters
) -> np.ndarray:
    """Run the E-step: sum expected counts within each partition, then across partitions."""
    states = len(params.initial)
    shape = (1 + states + len(params.emission), states)
    state_cols = [f"state_{n}" for n in range(states)]
    broadcast_params = broadcast_object(packed_blocks.sparkSession, params)

    def sum_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for symbol_bytes, active_counts in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            packed_symbols = np.frombuffer(
                symbol_bytes.as_buffer(), broadcast_params.value.symbol_type
            ).astype(np.intp)
            counts += _compute_block_counts(
                broadcast_params.value,
                packed_symbols,
                np.frombuffer(active_counts.as_py(), "<i4"),
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_cols]
        )

    totals = (
        packed_blocks.mapInArrow(
            sum_partition_counts,
            ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    broadcast_params.destroy()
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.transpose(
        [totals[name].to_numpy() for name in state_cols]
    )
    return counts


def train_markov_model(
    corpus: DataFrame,
    states: int = 8,
    common_words: int = 8192,
    iterations: int = 5,
    seed: int = 0,
) -> MarkovModel:
    """Run Baum-Welch on the output of :func:`tokenise_corpus`, excluding held-out documents.

    Emissions are initialised as seeded random perturbations of the unigram distribution. Each
    iteration interpolates them with that distribution, so no text has zero probability. With no
    training data, every token is the unknown word and has probability one.
    """
    vocabulary = settle(
        corpus.select(F.inline(F.arrays_zip("words", "uses")).alias("word", "uses"))
        .filter(F.col("uses") > 0)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    num_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")
    ).first()
    top_words = (
        vocabulary.filter(F.col("uses") > 1)
        .orderBy(F.desc("uses"), "word")
        .limit(common_words)
    )
    common_vocab, word_counts = (
        column.combine_chunks() for column in top_words.toArrow().columns
    )
    num_rare_tokens = num_tokens - int(word_counts.to_numpy().sum())
    unigram_probs = _normalise_counts(
        np.append(word_counts.to_numpy(), num_rare_tokens + 1.0)
    )[:, None]

    rng = np.random.default_rng(seed)
    params = HmmParameters(
        common_vocab,
        np.full(states, 1 / states),
        _normalise_counts(1 + rng.exponential(size=(states, states)), axis=1),
        _normalise_counts(
            unigram_probs * rng.exponential(size=(len(unigram_probs), states)) ** 2
        ),
    )
    with temporary_stages():
        packed_blocks = materialise_training_steps(corpus, params)
        for _ in range(iterations if num_tokens else 0):
            initial_counts, transition_counts, emission_counts = np.split(
                compute_expected_counts(packed_blocks, params), [1, 1 + states]
            )
            emission = (1 - _PRIOR_WEIGHT) * _normalise_counts(
                emission_counts + unigram_probs
            )
            params = HmmParameters(
                common_vocab,
                _normalise_counts(initial_counts[0] + 1 / states),
                _normalise_counts(transition_counts + 1 / states, axis=1),
                emission + _PRIOR_WEIGHT * unigram_probs,
            )
    return MarkovModel(params, vocabulary, num_tokens, vocab_size, num_rare_tokens)


def score_corpus(
    corpus: DataFrame, model: MarkovModel, id_col: str = "doc_id"
) -> DataFrame:
    """Score each document in a :func:`tokenise_corpus` result, not necessarily the training corpus.

    ``score`` is the exact log10 probability of the full token sequence, with all unseen words
    mapped to one unknown word. ``base_score`` is the same under an add-one smoothed unigram model,
    and ``n_known`` counts the tokens seen in training. An empty corpus gives an empty result.
    """
    block_words = corpus.select("block", F.posexplode("words").alias("slot", "word"))
    with temporary_settings(corpus.sparkSession, _SHUFFLED_HASH_JOIN_CONF):
        known_word_counts = settle(
            block_words.join(model.vocabulary, "word").drop("word")
        )
    broadcast_params = broadcast_object(corpus.sparkSession, model.chain)
    smoothed_total = model.tokens + model.distinct_words + 1
    smoothed_rare_total = (
        model.rare_tokens + model.distinct_words - len(model.chain.common) + 1
    )

    def score_block(block_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        params, [(word_indices, block)] = broadcast_params.value, _iter_blocks(
            block_table.drop("block").to_batches()
        )
        lengths = block["lengths"].to_numpy()
        word_symbols = params.symbols(block["words"])
        word_counts = np.zeros(len(word_symbols))
        word_counts[counts_table["slot"].to_numpy()] = counts_table["uses"].to_numpy()
        prob_given_symbol = np.where(
            word_symbols == len(params.common),
            (word_counts + 1) / smoothed_rare_total,
            1,
        )
        active_counts, packed_indices = _pack_sequences(lengths)
        packed_symbols = np.empty(len(word_indices), np.intp)
        packed_symbols[packed_indices] = word_symbols[word_indices]
        step_probs = [
            probs
            for _, probs in _forward(params, packed_symbols, active_counts, np.float64)
        ]
        token_probs = (
            np.concatenate(step_probs)[packed_indices] * prob_given_symbol[word_indices]
        )
        return pa.table(
            {
                "id": block["ids"],
                "held_out": block["held_out"],
                "n_tokens": lengths.astype(np.int64),
                "n_known": sum_runs((word_counts > 0)[word_indices], lengths).astype(
                    np.int64
                ),
                "base_score": sum_runs(
                    np.log10((word_counts + 1) / smoothed_total)[word_indices], lengths
                ),
                "score": sum_runs(np.log10(token_probs), lengths),
            }
        )

    schema = (
        f"id {corpus.schema['ids'].dataType.elementType.simpleString()}, held_out boolean, "
        "n_tokens long, n_known long, base_score double, score double"
    )
    blocks_with_counts = (
        corpus.drop("uses").groupBy("block").cogroup(known_word_counts.groupBy("block"))
    )
    return blocks_with_counts.applyInArrow(score_block, schema).withColumnRenamed(
        "id", id_col
    )
