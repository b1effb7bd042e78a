"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a document adds the
dot product of their vectors to the score. This captures interactions that a linear model cannot,
such as an insult and a group name scoring higher together than they do separately.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import (
    slice_by_size,
    list_lengths,
    offsets,
    positions_within_runs,
    sum_runs,
)
from paytally.llm.columns import let, extract_terms, text_or_empty
from paytally.llm.staging import broadcast_if_small, broadcast_object, settle
from paytally.storage.scratch import temporary_stages

THRESHOLD = 0.3

_STEM_LENGTH = 5
_TERMS_PER_BATCH = 500_000
_NUM_SKETCHES = 4
_SKETCH_TERMS = 8
# Sample weights are integer multiples of this unit, so their sums are exact in any order.
_SAMPLE_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Term strengths are computed from counts over all labelled documents. Weights and factors are
    fitted for every term in a sample of at most ``max_rows`` documents, selected by text hash.
    """

    max_rows: int = 30_000
    factors: int = 8
    steps: int = 600
    batch_rows: int = 128
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model with a ``bias``, plus a weight and ``factors`` row per term in the sorted ``hashes``.

    Discriminative terms use their ``strength`` as the feature value. Other terms have zero strength
    and are L2-normalised together, so they cannot outweigh a toxic term in a long document.
    """

    hashes: np.ndarray
    strength: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def values(self, term_idx: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the feature value of each term in a flattened batch of documents."""
        strength = self.strength[term_idx]
        normalised = (
            np.maximum(sum_runs(strength == 0, doc_lengths), 1).astype(strength.dtype)
            ** -0.5
        )
        return np.where(strength == 0, np.repeat(normalised, doc_lengths), strength)

    def predict(
        self, term_idx: np.ndarray, doc_lengths: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability of label 1 and the sum of its term vectors.

        The vector sum lets pairwise interactions be computed in time linear in the number of terms.
        """
        vectors = self.factors.take(term_idx, axis=0)
        vectors *= values[:, None]
        term_scores = (
            self.weights[term_idx] * values
            - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        vector_sums = sum_runs(vectors, doc_lengths).astype(float)
        log_odds = (
            self.bias
            + sum_runs(term_scores, doc_lengths)
            + (vector_sums**2).sum(axis=1) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), vector_sums

    def probabilities(self, term_hashes: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each list of distinct term hashes."""
        known_terms = _lookup_term_indices(self.hashes, term_hashes)
        term_idx = known_terms.flatten().to_numpy()
        doc_lengths = list_lengths(known_terms)
        return self.predict(term_idx, doc_lengths, self.values(term_idx, doc_lengths))[
            0
        ]


def hash_terms(text: Column) -> Column:
    """Return the distinct hashes of a text's terms and stems. Stems match inflected forms."""

    def hash_with_stems(terms: Column) -> Column:
        stem_hashes = F.transform(
            terms, lambda term: F.hash(F.left(term, F.lit(_STEM_LENGTH)))
        )
        return F.array_union(F.transform(terms, lambda term: F.hash(term)), stem_hashes)

    return let(extract_terms(text), hash_with_stems)


def _lookup_term_indices(vocabulary: np.ndarray, term_hashes: pa.Array) -> pa.Array:
    """Map each list of term hashes to indices into ``vocabulary``, dropping unknown terms."""
    unique_hashes, inverse = np.unique(
        term_hashes.flatten().to_numpy(), return_inverse=True
    )
    term_idx = np.searchsorted(vocabulary, unique_hashes)
    is_known = term_idx < len(vocabulary)
    is_known[is_known] = vocabulary[term_idx[is_known]] == unique_hashes[is_known]
    term_idx = term_idx[inverse]
    is_known = is_known[inverse]
    bounds = offsets(sum_runs(is_known, list_lengths(term_hashes)))
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), term_idx[is_known].astype(np.int32)
    )


class _AdaGrad:
    """Sparse AdaGrad optimiser that updates, in place, only the parameter rows used by a batch.

    Weight decay accrues for every row at every step, but is applied lazily when a row is next used.
    """

    def __init__(self, params: np.ndarray, training: TrainingConfig):
        self.learnt, self.training = params, training
        self.squares = np.full_like(params, 1e-6)
        self.shrunk_until = np.zeros((len(params), 1), params.dtype)

    def shrink(self, rows: np.ndarray, step: int) -> None:
        rates = self.training.learning_rate / np.sqrt(self.squares.take(rows, axis=0))
        pending_decay = self.training.penalty * (
            step - self.shrunk_until.take(rows, axis=0)
        )
        self.learnt[rows] = self.learnt.take(rows, axis=0) * np.exp(
            -rates * pending_decay
        )
        self.shrunk_until[rows] = step

    def descend(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        self.squares[rows] = grad_sq_sum = self.squares.take(rows, axis=0) + gradient**2
        update = self.training.learning_rate * gradient / np.sqrt(grad_sq_sum)
        self.learnt[rows] = self.learnt.take(rows, axis=0) - update


def _fit(
    sample: pa.Table, term_strengths: pa.Table, training: TrainingConfig
) -> FactorizationMachine:
    """Minimise logistic loss with AdaGrad on mini-batches sampled in proportion to ``share``."""
    vocabulary = np.sort(pc.unique(pc.list_flatten(sample["terms"])).to_numpy())
    strength = np.zeros(len(vocabulary), np.float32)
    strength[np.searchsorted(vocabulary, term_strengths["term"].to_numpy())] = (
        term_strengths["strength"].to_numpy()
    )
    labels = sample["label"].to_numpy().astype(float)
    sample_weights = sample["share"].to_numpy()
    term_hashes = sample["terms"].combine_chunks()

    rng = np.random.default_rng(training.seed)
    prior = np.log(
        (sample_weights.dot(labels) + 0.01) / (sample_weights.dot(1 - labels) + 1)
    )
    factors = 0.02 * rng.standard_normal(
        (len(vocabulary), training.factors), np.float32
    )
    model = FactorizationMachine(
        vocabulary, strength, prior, np.zeros_like(strength), factors
    )
    optimisers = [
        _AdaGrad(params, training) for params in (model.weights[:, None], factors)
    ]
    bias_grad_sq_sum = 1e-2

    for step in range(training.steps if len(labels) else 0):
        batch_idx = rng.choice(
            len(labels), training.batch_rows, p=sample_weights / sample_weights.sum()
        )
        batch = term_hashes.take(batch_idx)
        unique_hashes, inverse = np.unique(
            batch.flatten().to_numpy(), return_inverse=True
        )
        doc_lengths, active_rows = list_lengths(batch), np.searchsorted(
            vocabulary, unique_hashes
        )
        for optimiser in optimisers:
            optimiser.shrink(active_rows, step)
        term_idx = active_rows[inverse]
        values = model.values(term_idx, doc_lengths)
        probabilities, vector_sums = model.predict(term_idx, doc_lengths, values)
        errors = (probabilities - labels[batch_idx]) / len(batch_idx)

        term_grads = values * np.repeat(errors, doc_lengths)
        pair_grads = [
            np.bincount(inverse, term_grads * np.repeat(factor, doc_lengths))
            for factor in vector_sums.T
        ]
        self_pair_grads = np.bincount(inverse, term_grads * values)[
            :, None
        ] * factors.take(active_rows, axis=0)
        gradients = (
            np.bincount(inverse, term_grads)[:, None],
            np.transpose(pair_grads) - self_pair_grads,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.descend(active_rows, gradient.astype(np.float32, order="C"))
        bias_grad_sq_sum += errors.sum() ** 2
        model.bias -= errors.sum() / np.sqrt(bias_grad_sq_sum)

    for optimiser, offset in product(
        optimisers, range(0, len(vocabulary), _TERMS_PER_BATCH)
    ):
        optimiser.shrink(
            np.arange(offset, min(offset + _TERMS_PER_BATCH, len(vocabulary))),
            training.steps,
        )
    return model


def _minhash_keys(term_hashes: Column, label: Column) -> Column:
    """Build bottom-k MinHash keys. Near-duplicates with the same label very likely share a key."""

    def build_sketch(seed: int) -> Column:
        sorted_hashes = F.sort_array(
            F.transform(term_hashes, lambda term: F.hash(term, F.lit(seed)))
        )
        return F.xxhash64(F.lit(seed), label, F.slice(sorted_hashes, 1, _SKETCH_TERMS))

    return F.array(*map(build_sketch, range(_NUM_SKETCHES)))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a sample weight, ``share``, that splits one document's weight among its near-duplicates.

    Otherwise every term in a heavily duplicated text would appear correlated with its label.
    """
    sketch_keys = examples.select("lot", "label", F.explode("sketches").alias("sketch"))
    duplicate_groups = settle(
        sketch_keys.groupBy("sketch").count().filter(F.col("count") > 1)
    )
    sample_weights = settle(
        sketch_keys.join(broadcast_if_small(duplicate_groups), "sketch")
        .groupBy("lot", "label")
        .agg(
            (
                F.ceil(1 / _SAMPLE_WEIGHT_UNIT / F.max("count")) * _SAMPLE_WEIGHT_UNIT
            ).alias("share")
        )
    )
    joined = examples.join(broadcast_if_small(sample_weights), ["lot", "label"], "left")
    return joined.drop("sketches").fillna({"share": 1.0})


def _select_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` significantly associated with a label, and its ``strength``.

    Terms are selected by a G-test whose threshold grows with the number of terms tested, to limit
    false positives. The strength is the absolute log odds ratio.
    """
    weighted_sums = [
        F.coalesce(F.sum(F.when(condition, F.col("share"))), F.lit(0.0)).alias(name)
        for name, condition in {"uses": F.lit(True), "toxic": F.col("label")}.items()
    ]
    total, toxic_total = examples.agg(*weighted_sums).first()
    counts = settle(
        examples.select("label", "share", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*weighted_sums)
        .filter(F.col("uses") > 1)
    )
    doc_freq = F.col("uses")
    toxic_freq = F.col("toxic")
    clean_freq = F.col("uses") - F.col("toxic")
    clean_total = total - toxic_total
    cells = [
        (toxic_freq, doc_freq, toxic_total),
        (clean_freq, doc_freq, clean_total),
        (toxic_total - toxic_freq, total - doc_freq, toxic_total),
        (clean_total - clean_freq, total - doc_freq, clean_total),
    ]
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.ln(n / a / b * total)).otherwise(0) for n, a, b in cells
    )
    log_odds = sum(
        sign * F.ln(n + 0.5) for sign, (n, _, _) in zip((1, -1, -1, 1), cells)
    )
    significant_terms = counts.filter(g_statistic > 1.5 * np.log(counts.count() + 1))
    return settle(significant_terms.select("term", F.abs(log_odds).alias("strength")))


def _sample_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Take the first ``max_rows`` examples by text hash (``lot``) and label, sorting only keys."""
    key_cols = ["lot", "label"]
    # Hashes are uniformly distributed, so prefilter to about 2 * max_rows before the sort.
    prefilter = (F.col("lot") / 2.0**64 + 0.5) * examples.count() < 2 * max_rows
    sampled_keys = (
        examples.filter(prefilter).select(key_cols).orderBy(key_cols).limit(max_rows)
    )
    return examples.join(F.broadcast(settle(sampled_keys)), key_cols, "left_semi")


@temporary_stages()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Train a model using only the full text of the documents labelled 1 or 0 in ``labels``.

    Null labels and null ids are ignored. An id with conflicting labels is treated as toxic.
    Examples are deduplicated by text and label, and near-duplicates have a combined weight of about
    one. With no training examples, every text scores about 0.01.
    """
    doc_labels = settle(
        labels.select(
            F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    examples = settle(
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(broadcast_if_small(doc_labels), "id")
        .withColumns({"lot": F.xxhash64("text"), "terms": hash_terms(F.col("text"))})
        .select("lot", "label", "terms")
        .dropDuplicates(["lot", "label"])
        .withColumn("sketches", _minhash_keys(F.col("terms"), F.col("label")))
    )
    examples = _with_sample_weights(examples)
    sampled_examples = _sample_examples(examples, training.max_rows)
    vocabulary = sampled_examples.select(F.explode("terms").alias("term")).distinct()
    term_strengths = vocabulary.join(
        broadcast_if_small(_select_discriminative_terms(examples)), "term"
    )
    sample = sampled_examples.toArrow().sort_by(
        [("lot", "ascending"), ("label", "ascending")]
    )
    return _fit(sample, term_strengths.toArrow(), training)


def _predict_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str
) -> Column:
    broadcast_model = broadcast_object(docs.sparkSession, model)

    @F.arrow_udf("double")
    def predict_probability(term_hashes: pa.Array) -> pa.Array:
        slices = slice_by_size(list_lengths(term_hashes), _TERMS_PER_BATCH)
        return pa.array(
            np.concatenate(
                [broadcast_model.value.probabilities(term_hashes[s]) for s in slices]
            )
        )

    return predict_probability(hash_terms(text_or_empty(text_col)))


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``score`` in [0, 1] and ``predicted``, which is 1 if score >= threshold.

    The score depends only on the full text, so duplicate rows get the same score and null ids are
    allowed. Null and empty texts are scored by the bias alone. Empty input returns an empty result.
    """
    scored = docs.select(
        id_col, _predict_toxicity(docs, model, text_col).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: FactorizationMachine,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`score_toxicity` predicts 0."""
    return docs.filter(_predict_toxicity(docs, model, text_col) < threshold)
