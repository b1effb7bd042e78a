import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paytally.llm import markov
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def tokenize(text):
    return [*split_words(ascii_lower(text)), markov.END_TOKEN]


def enumerate_state_paths(hmm, symbols):
    """Yield every hidden state sequence with its joint probability."""
    for path in product(range(len(hmm.initial)), repeat=len(symbols)):
        transition_prob = hmm.transition[list(path[:-1]), list(path[1:])].prod()
        yield path, hmm.initial[path[0]] * transition_prob * hmm.emission[
            symbols, list(path)
        ].prod()


def test_expected_counts_match_sum_over_all_paths(spark):
    rng = np.random.default_rng(1)
    hmm = markov.HmmParameters(
        pa.array(["a", "b", markov.END_TOKEN]),
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    texts = ["a b a c b", "b", "", "c A a", "b b a a", "a b a c b"]
    expected = np.zeros((1 + 3 + 4, 3))
    for text in texts:
        symbols = hmm.symbols(pa.array(tokenize(text)))
        path_probs = dict(enumerate_state_paths(hmm, symbols))
        likelihood = sum(path_probs.values())
        for path, joint_prob in path_probs.items():
            row_indices = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(expected, (row_indices, [*path, *path]), joint_prob / likelihood)

    docs_df = create_documents_df(spark, [*enumerate(texts), (99, "a a a b")])
    corpus = markov.tokenise_corpus(docs_df, F.col("doc_id") == 99, block_bytes=25)
    training_steps = markov.materialise_training_steps(corpus, hmm)
    assert markov.compute_expected_counts(training_steps, hmm) == pytest.approx(
        expected
    )


def test_scores_match_reference_counts_and_unscaled_forward_algorithm(spark):
    rows = [
        (1, "The end END of\tit"),
        (2, "the unseen É é"),
        (3, " of  the "),
        *make_edge_case_rows(),
    ]
    held_out_ids = {2, -5}
    corpus = markov.tokenise_corpus(
        create_documents_df(spark, rows),
        F.col("doc_id").isin(*held_out_ids),
        block_bytes=600,
    )
    model = markov.train_markov_model(corpus, states=3, common_words=50, iterations=1)
    token_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    assert (
        dict(collect_rows(model.vocabulary)) == token_counts
        and model.tokens == token_counts.total()
    )

    hmm = model.chain
    common_word_ids = {word: i for i, word in enumerate(model.chain.common.to_pylist())}
    rare_mass = (
        sum(
            count + 1
            for word, count in token_counts.items()
            if word not in common_word_ids
        )
        + 1
    )

    def get_emission_probs(word):
        if word in common_word_ids:
            return hmm.emission[common_word_ids[word]]
        return hmm.emission[-1] * (token_counts[word] + 1) / rare_mass

    assert sum(map(get_emission_probs, [*token_counts, "never seen"])) == pytest.approx(
        np.ones(3)
    )

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        log_prior = np.log(hmm.initial)
        for token in tokens:
            log_joint = log_prior + np.log(get_emission_probs(token))
            log_prior = np.logaddexp.reduce(log_joint[:, None] + np.log(hmm.transition))
        smoothed_total = model.tokens + len(token_counts) + 1
        return (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in token_counts for token in tokens),
            sum(
                math.log10((token_counts[token] + 1) / smoothed_total)
                for token in tokens
            ),
            np.logaddexp.reduce(log_joint) / math.log(10),
        )

    assert_rows_equal(
        markov.score_corpus(corpus, model),
        [build_expected_row(*row) for row in rows],
        1e-9,
    )


def test_learned_word_order_generalizes_to_unseen_text(spark):
    rng = Random(3)
    parts_of_speech = [
        ["the", "a"],
        ["cat", "dog", "owl", "fox"],
        ["sees", "likes", "bites"],
    ]

    def generate_grammatical_words():
        return [rng.choice(part) for _ in range(20) for part in parts_of_speech]

    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(generate_grammatical_words())) for doc_id in range(60)],
    )
    model = markov.train_markov_model(markov.tokenise_corpus(docs_df), iterations=10)
    words = generate_grammatical_words()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    unseen_corpus = markov.tokenise_corpus(create_documents_df(spark, enumerate(texts)))
    ordered, shuffled = (
        markov.score_corpus(unseen_corpus, model).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score + 10 and shuffled.score < shuffled.base_score
    )


def test_empty_training_corpus(spark):
    empty_corpus = markov.tokenise_corpus(create_documents_df(spark, []))
    model = markov.train_markov_model(empty_corpus)
    assert collect_rows(markov.score_corpus(empty_corpus, model)) == []
    scored_df = markov.score_corpus(
        markov.tokenise_corpus(create_documents_df(spark, [(1, "a b")])), model
    )
    assert_rows_equal(scored_df, [(1, False, 3, 0, 0.0, 0.0)])
