"""Corpus pipeline: run the ``paytally.llm`` cleaning stages from raw documents to token ids.

Each stage consumes the previous stage's output. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.decontamination import drop_contaminated
from paytally.llm.pieces import encode_pieces
from paytally.llm.queries import toxicity_training_labels
from paytally.llm.secret_scan import redact_secrets
from paytally.llm.simhash import find_near_duplicate_groups
from paytally.llm.staging import materialise_result
from paytally.llm.tables import read_corpus_table, read_piece_model
from paytally.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop all toxic ones. No-op without labels."""
    return drop_toxic(
        docs, train_toxicity_model(docs, toxicity_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form a single group."""
    return find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id and SentencePiece ids. Null and empty texts yield no tokens."""
    return encode_pieces(docs, read_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
