"""Persistence for trained models and their holdout metrics."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from paytally.storage.folders import Folder

log = logging.getLogger(__name__)

MODEL_DIR_SETTING = "spark.paytally.modelDir"

_HOLDOUT_METRICS_FILE = "held_out.json"


def new_model_path(spark: SparkSession, name: str) -> str:
    """Return a unique, persistent path in the model directory, or in the warehouse if unset."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = spark.conf.get(MODEL_DIR_SETTING, None) or f"{warehouse}/paytally-models"
    return f"{root}/{name}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_holdout_metrics(spark: SparkSession, path: str, metrics: Mapping) -> None:
    """Write holdout metrics as JSON to the model's directory."""
    Folder(spark, path).write_note(_HOLDOUT_METRICS_FILE, json.dumps(metrics))
    log.info("saved %s; on held-out rows: %s", path, metrics)


def save_model(
    spark: SparkSession, model: MLWritable, path: str, metrics: Mapping
) -> None:
    """Save a model and its holdout metrics to ``path``, which must not already exist."""
    model.save(path)
    save_holdout_metrics(spark, path, metrics)


def load_holdout_metrics(spark: SparkSession, path: str) -> dict | None:
    """Return the metrics saved by :func:`save_model`, or None if ``path`` has no complete model."""
    return json.loads(Folder(spark, path).read_note(_HOLDOUT_METRICS_FILE) or "null")
