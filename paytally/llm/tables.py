"""Schemas and readers for the corpus tables, and a loader for the tokenizer model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paytally.llm.piece_model import PieceModel

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_piece_model(path: str | None = None) -> PieceModel:
    """Load the tokenizer model from ``path``, or the default model from ``$TOKENIZER_DIR``."""
    return PieceModel.read(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
