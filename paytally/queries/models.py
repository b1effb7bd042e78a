"""Forecasting and classification queries evaluated on holdout data. ``models.store`` persists the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.conform.deliveries import bank_rows, build_monthly_series
from paytally.models import bank_type, breach, forecast, segments
from paytally.models.store import (
    load_holdout_metrics,
    new_model_path,
    save_holdout_metrics,
)
from paytally.sources.tables import read_table
from paytally.storage.scratch import create_scratch_folder, stage
from paytally.storage.tables import Table

TRAINING_CUT_OFF = date(2025, 1, 1)


def _read_monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_series(
        read_table(spark, data_dir, "monthly_figures"), ["volume_mn"]
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume forecast on each network's latest three months, using the earlier months."""
    results = stage(forecast.backtest(_read_monthly_volumes(spark, data_dir)))
    metrics = {"median_relative_errors": forecast.backtest_errors(results)}
    save_holdout_metrics(spark, new_model_path(spark, "volume-forecast"), metrics)
    return results


def forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume for the three months after each network's latest month."""
    return forecast.forecast_ahead(_read_monthly_volumes(spark, data_dir))


def learn_bank_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the earlier labels and predict the types of recently labelled banks."""
    labels = read_table(spark, data_dir, "bank_labels")
    return bank_type.train_and_evaluate(
        labels, TRAINING_CUT_OFF, new_model_path(spark, "bank-type")
    )


def retype_stored_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored banks by ``known_banks``, falling back to the latest label, then a new model."""
    table_names = ("stored_banks", "known_banks", "bank_labels")
    banks, known_banks, labels = (
        read_table(spark, data_dir, name) for name in table_names
    )
    model_path = new_model_path(spark, "bank-type")
    bank_type.train_and_evaluate(labels, TRAINING_CUT_OFF, model_path)
    saved_model_path = model_path if load_holdout_metrics(spark, model_path) else None
    dimension = Table(
        spark, bank_type.CLASSIFIED_BANKS, create_scratch_folder(spark, "star")
    )
    dimension.append(
        bank_type.reclassify_banks(saved_model_path, banks, known_banks, labels)
    )
    return dimension.read()


def segment_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment banks into four peer groups by their decline and reversal rates."""
    rows = bank_rows(read_table(spark, data_dir, "bank_quality"), segments.RATES)
    return segments.segment_banks(rows)


def predict_decline_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bank's probability of a technical decline rate above 1% in recent months."""
    rows = bank_rows(read_table(spark, data_dir, "bank_quality"), ["td_pct"])
    return breach.train_and_test(
        rows, TRAINING_CUT_OFF, new_model_path(spark, "decline-breach")
    )
