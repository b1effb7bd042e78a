from itertools import product
from random import Random
from statistics import mean

from pyspark.sql import functions as F

from paytally.llm import queries
from paytally.llm.tables import SCHEMAS, read_corpus_table
from paytally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    hash_terms,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows


def create_labels_df(spark, labels):
    return create_df(
        spark, SCHEMAS["labels"], [(doc_id, None, toxic) for doc_id, toxic in labels]
    )


def test_learns_word_interactions_that_are_not_linearly_separable(spark):
    # Synthetic slang: each word is toxic when paired with one fictional group, but not the other.
    rng = Random(1)
    toxic_pairs = {("soggy", "elves"), ("rusty", "gnomes")}
    slang = ["soggy", "rusty"]
    groups = ["elves", "gnomes"]
    pairs = [(rng.choice(slang), rng.choice(groups)) for _ in range(900)]
    rows = [(n, f"{a} {generate_text(rng, 12)} {b}") for n, (a, b) in enumerate(pairs)]
    labels = [(n, int(pair in toxic_pairs)) for n, pair in enumerate(pairs)]
    docs_df = create_documents_df(spark, rows)
    model = train_toxicity_model(
        docs_df, create_labels_df(spark, labels[:700]), TrainingConfig(max_rows=600)
    )
    predictions = dict(
        collect_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
    )
    assert mean(predictions[doc_id] == toxic for doc_id, toxic in labels[700:]) > 0.95


def test_learns_toxic_terms_despite_long_near_duplicates(spark):
    # Each synthetic insult is rarer than the neutral words in two long, heavily duplicated toxic texts.
    rng = Random(3)
    toxic_terms = ["soggy", "rusty", "mouldy", "wonky"]
    rows = [
        (n, f"{generate_text(rng, 30)} {toxic_terms[n % 4] * (n % 5 == 0)}")
        for n in range(800)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(800)]
    originals = [f"{generate_text(rng, 4000)} {term}" for term in toxic_terms[:2]]
    near_duplicates = [
        (n, f"{originals[n % 2]} {generate_text(rng, 20)}") for n in range(1000, 1160)
    ]
    labels_df = create_labels_df(
        spark, [*labels[:500], *((n, 1) for n, _ in near_duplicates)]
    )
    docs_df = create_documents_df(spark, [*rows, *near_duplicates])
    model = train_toxicity_model(docs_df, labels_df)
    predictions = dict(
        collect_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
    )
    assert all(predictions[doc_id] == toxic for doc_id, toxic in labels[500:])
    assert all(predictions[doc_id] for doc_id, _ in near_duplicates)
    training_terms_df = docs_df.join(labels_df, "doc_id", "left_semi").select(
        F.explode(hash_terms(docs_df.text))
    )
    assert set(model.hashes) == {
        term for (term,) in collect_rows(training_terms_df.distinct())
    }


def test_learns_interactions_between_rare_words(spark):
    # Each synthetic slang word is uncorrelated with the label and rarer than all 300 filler words.
    rng = Random(4)
    toxic_pairs = {("soggy", "elves"), ("rusty", "gnomes")}
    pairs = list(product(["soggy", "rusty"], ["elves", "gnomes"])) * 200
    rows = [(n, f"{a} {generate_text(rng, 12)} {b}") for n, (a, b) in enumerate(pairs)]
    labels = [(n, int(pair in toxic_pairs)) for n, pair in enumerate(pairs)]
    filler_words = [f"w{n}" for n in range(300)]
    filler_labels = [(n, n % 2) for n in range(1000, 1900)]
    rows += [
        (n, " ".join(rng.sample(filler_words, 150)) + " fool" * toxic)
        for n, toxic in filler_labels
    ]
    docs_df = create_documents_df(spark, rows)
    model = train_toxicity_model(
        docs_df, create_labels_df(spark, [*labels[:600], *filler_labels])
    )
    predictions = dict(
        collect_rows(score_toxicity(docs_df, model), "doc_id", "predicted")
    )
    assert mean(predictions[doc_id] == toxic for doc_id, toxic in labels[600:]) > 0.95


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(2)
    rows = [
        (n, f"{generate_text(rng, 30)} {'Soggy, fool!' * (n % 5 == 0)}")
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (9000, 0)]
    toxic_suffix_row = (None, f"{generate_text(rng, 30_000)} soggy FOOL")
    docs_df = create_documents_df(
        spark, [*rows, toxic_suffix_row, *make_edge_case_rows()]
    )
    model = train_toxicity_model(docs_df, create_labels_df(spark, labels))

    scores = collect_rows(score_toxicity(docs_df, model))
    assert len(scores) == len(rows) + 1 + len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert_rows_equal(
        non_toxic_df.select("doc_id", "text"),
        [*(row for row in rows if row[0] % 5), *make_edge_case_rows()],
    )

    retrained_model = train_toxicity_model(
        docs_df.repartition(5), create_labels_df(spark, reversed(labels))
    )
    assert (
        retrained_model.bias == model.bias
        and (retrained_model.factors == model.factors).all()
    )


def test_empty_training_set_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, [(1, "anything"), (2, None)])
    model = train_toxicity_model(docs_df.limit(0), create_labels_df(spark, [(1, 1)]))
    assert_rows_equal(score_toxicity(docs_df, model).drop("score"), [(1, 0), (2, 0)])
    assert collect_rows(score_toxicity(docs_df.limit(0), model)) == []


def test_held_out_recall_and_precision(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    labels_df = read_corpus_table(spark, larger_data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, larger_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    results = collect_rows(held_out_df, "toxic", "predicted")
    assert mean(predicted for toxic, predicted in results if toxic) > 0.85
    assert mean(toxic for toxic, predicted in results if predicted) > 0.95
