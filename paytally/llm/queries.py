"""Queries that run each corpus operator on its full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import markov, quality, toxicity, warc
from paytally.llm.columns import in_fold
from paytally.llm.decontamination import find_contamination
from paytally.llm.pieces import encode_pieces
from paytally.llm.secret_scan import BASE_RULES, find_secrets
from paytally.llm.simhash import near_duplicate_groups
from paytally.llm.suffix_dedup import remove_duplicate_substrings
from paytally.llm.tables import read_corpus_table, read_piece_model
from paytally.llm.urls import apply_url_rules
from paytally.sources.tables import literal_table
from paytally.storage.scratch import create_scratch_folder

# Host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with parity and round-trip checks."""
    return encode_pieces(_read_documents(spark, data_dir), read_piece_model())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return quality.evaluate_quality(_read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then summarise the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, create_scratch_folder(spark, "archives"))
    return warc.summarize_records(warc.read_chunks(archives)).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_headers")["page-id"].cast("long").alias("refers_to"),
        "n_chunks",
        "intact",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the longest matching rule; unmatched pages are allowed."""
    rules = literal_table(
        spark, URL_RULES, dict.fromkeys(["host", "path", "verdict"], "string")
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing later occurrences of duplicate 100-byte substrings."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    corpus = markov.tokenise_corpus(
        _read_documents(spark, data_dir), held_out=in_fold("doc_id", 7, 2)
    )
    model = markov.train_markov_model(corpus)
    return markov.score_corpus(corpus, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 80% or more of the item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), items)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", 4, 2)


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the quarter held out for testing."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, toxicity_training_labels(spark, data_dir)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
