import math
import statistics
import unicodedata
from collections import Counter
from random import Random

import pytest

from paytally.llm import quality, queries
from paytally.llm.staging import settle
from paytally.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_native_plan,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, create_df, collect_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def reference_class_counts(text):
    def classify_character(character):
        category = unicodedata.category(character)
        class_matches = [
            not split_words(character),
            category in ("Ll", "Lo", "Lm") or category[0] == "M",
            category[0] == "L",
            category[0] == "N",
            character in quality.SYMBOLS,
            category[0] == "S",
            category[0] == "P",
            True,
        ]
        return class_matches.index(True)

    counts = Counter(map(classify_character, text))
    return [counts[class_index] for class_index in range(8)]


def reference_js_distance(p_counts, q_counts):
    def compute_entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (
        [count / sum(counts) for count in counts] for counts in (p_counts, q_counts)
    )
    mixture_entropy = compute_entropy((a + b) / 2 for a, b in zip(p, q))
    return math.sqrt(
        abs(mixture_entropy - (compute_entropy(p) + compute_entropy(q)) / 2)
    )


def generate_sentences(rng, stopwords, num_words):
    def sample_word():
        return rng.choice(stopwords) if rng.random() < 0.4 else generate_text(rng, 1)

    return " ".join(sample_word() + "." * (i % 12 == 11) for i in range(num_words))


def test_counts_match_reference(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        quality, "settle", lambda df: staged_dfs.append(df) or settle(df)
    )
    rng = Random(1)
    passage = generate_text(rng, 15)
    texts = [
        "a " * 9,
        "a " * 8,
        f"{passage} {generate_text(rng, 70)} {passage}",
        f"{passage} {generate_text(rng, 69)} {passage}",
        "x\n \nx\n \nx\r\nx \n\n#*$%&|<>@",
        "x y " * 20_000,
        *(" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    evaluated_df = quality.evaluate_quality(docs_df)
    assert_rows_equal(
        evaluated_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    for df in (*staged_dfs, evaluated_df):
        assert_native_plan(df)


def test_distances_match_reference_and_flag_outliers(spark):
    rng = Random(2)
    stopwords = {
        "en": ["the", "of", "and"],
        "de": ["der", "die", "und"],
        None: ["la", "de"],
    }
    clean_docs = [
        (generate_sentences(rng, stopwords[lang], 300), lang)
        for lang in stopwords
        for _ in range(9)
    ]
    outliers = {
        "shouting": (generate_sentences(rng, stopwords["en"], 300).upper(), "en"),
        "digits": (" ".join(f"the {rng.random()}" for _ in range(40)), "en"),
        "keywords": (generate_text(rng, 300), "en"),
        "wrong language": (generate_sentences(rng, stopwords["de"], 300), "en"),
    }
    short_docs = [
        ("A B C D E F G H I J K L M N O P Q R S T U", "en"),
        (generate_text(rng, 99), "en"),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*clean_docs, *short_docs, *outliers.values()])
    ]

    def build_expected_row(doc_id, text, lang):
        same_lang_docs = [doc for _, doc, doc_lang in rows if doc_lang == lang]
        class_frequencies = [
            [int(1e4 * count / len(doc) + 0.5) for count in reference_class_counts(doc)]
            for doc in same_lang_docs
        ]
        lang_word_counts = Counter(split_words(" ".join(same_lang_docs)))
        top_words = sorted(
            lang_word_counts, key=lambda word: (-lang_word_counts[word], word)
        )[:20]

        def build_histogram(counts):
            return [
                *(counts[word] for word in top_words),
                counts.total() - sum(counts[word] for word in top_words),
            ]

        doc_word_counts = Counter(split_words(text))
        class_distance = reference_js_distance(
            reference_class_counts(text),
            list(map(statistics.median, zip(*class_frequencies))),
        )
        word_distance = reference_js_distance(
            build_histogram(doc_word_counts), build_histogram(lang_word_counts)
        )
        return (
            doc_id,
            (text, lang) not in outliers.values(),
            class_distance if len(text) >= 200 else None,
            word_distance if doc_word_counts.total() >= 100 else None,
        )

    profiles = quality.build_language_profiles(create_documents_df(spark, rows))
    unknown_lang_row = (99, generate_text(rng, 300).upper(), "xx")
    evaluated_df = quality.evaluate_quality(
        create_documents_df(spark, [*rows, unknown_lang_row]), profiles
    )
    assert_rows_equal(
        evaluated_df.select("doc_id", "kept", "class_distance", "word_distance"),
        [*(build_expected_row(*row) for row in rows), (99, True, None, None)],
        tolerance=1e-7,
    )
    assert_rows_equal(
        quality.evaluate_quality(create_documents_df(spark, rows)),
        collect_rows(evaluated_df.filter("doc_id < 99")),
    )


def test_js_distance_ranges_from_zero_to_one(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 9]), ([0, 0], [1, 1])]
    df = create_df(spark, "a array<int>, b array<int>", pairs)
    distances_df = df.select(quality.jensen_shannon_distance(df.a, df.b))
    assert collect_rows(distances_df) == [(0.0,), (pytest.approx(1),), (None,)]


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    assert collect_rows(quality.evaluate_quality(docs_df)) == []


def test_corpus_is_scanned_twice_without_precomputed_profiles(
    spark, data_dir, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        quality, "settle", lambda df: staged_dfs.append(df) or settle(df)
    )
    evaluated_df = queries.quality_verdicts(spark, data_dir)
    files_read = [" ".join(df.inputFiles()) for df in (*staged_dfs, evaluated_df)]
    assert sum("documents.parquet" in files for files in files_read) == 2


def test_keeps_high_quality_and_rejects_most_low_quality_documents(spark, data_dir):
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_rows(labelled_df, "quality", "base_failed", "kept")
    high_quality_passed = [
        passed for label, base_failed, passed in rows if label == 1 and not base_failed
    ]
    low_quality_passed = [passed for label, _, passed in rows if label == 0]
    assert statistics.mean(high_quality_passed) > 0.98
    assert statistics.mean(low_quality_passed) < 0.3
