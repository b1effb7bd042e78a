"""Tests that models beat their baselines on holdout data, are deterministic and avoid leakage."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from paytally.conform.deliveries import bank_rows
from paytally.models import bank_type, breach, forecast, segments
from paytally.queries import models
from paytally.queries.models import TRAINING_CUT_OFF
from paytally.schemas import INPUT_SCHEMAS, to_ddl
from paytally.session import temporary_settings
from paytally.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_df,
    month,
    month_range,
    collect_rows,
    table,
)


def _create_monthly_figures_df(spark, volumes: list[float], network: int = 1):
    monthly_volumes = zip(month_range("2020-01", len(volumes)), volumes)
    rows = (
        {"network_id": network, "month": period, "volume_mn": volume}
        for period, volume in monthly_volumes
    )
    return table(spark, "monthly_figures", rows)


def test_forecasts_beat_last_value_baseline(spark, data_dir):
    results_df = models.forecast_volume(spark, data_dir)
    actual, baseline, predicted = np.array(
        collect_rows(results_df.drop("network_id", "month"))
    ).T
    assert len(actual) >= 100
    assert np.median(abs(predicted / actual - 1)) < 0.75 * np.median(
        abs(baseline / actual - 1)
    )


def test_forecasts_ignore_holdout_volumes(spark):
    history = [
        0.0,
        None,
        *(100 * 1.01**t * (1.2 if t % 12 == 1 else 1) for t in range(48)),
    ]
    control_df, perturbed_df = (
        _create_monthly_figures_df(spark, history + holdout)
        for holdout in ([1.0] * 3, [1e9, 5.0, 1e-9])
    )
    columns = ("month", "baseline_mn", "forecast_mn")
    expected = collect_rows(forecast.backtest(control_df), *columns)
    assert_rows_equal(
        collect_rows(forecast.backtest(perturbed_df), *columns), expected, tolerance=0
    )

    forecast_rows = sorted(
        collect_rows(
            forecast.forecast_ahead(_create_monthly_figures_df(spark, history)).drop(
                "network_id"
            )
        )
    )
    assert_rows_equal(forecast_rows, [row[::2] for row in expected])
    true_volumes = [100 * 1.01**48, 120 * 1.01**49, 100 * 1.01**50]
    assert [volume for _, volume in forecast_rows] == pytest.approx(
        true_volumes, rel=0.02
    )


def test_forecasts_stay_finite_and_require_enough_history(spark):
    extreme_growth_df = _create_monthly_figures_df(
        spark, [10.0 ** min(26 * t - 300, 308) for t in range(27)]
    )
    results = collect_rows(
        forecast.backtest(
            extreme_growth_df.union(
                _create_monthly_figures_df(spark, [1.0] * 26, network=2)
            )
        )
    )
    assert [row[0] for row in results] == [1, 1, 1]
    assert all(0 < row[-1] < math.inf for row in results)
    assert_rows_equal(
        forecast.forecast_ahead(_create_monthly_figures_df(spark, [7.0]), 1),
        [(1, month("2020-02"), 7.0)],
    )


def test_bank_type_model_trains_only_on_labels_before_cutoff(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "bank_labels")
    predictions = collect_rows(
        bank_type.train_and_evaluate(labels_df, TRAINING_CUT_OFF, str(tmp_path / "a"))
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in predictions]) >= 0.8
    )

    is_holdout = (F.col("labelled_on") >= TRAINING_CUT_OFF) & F.isnotnull("bank_type")
    relabelled_df = labels_df.withColumn(
        "bank_type", F.when(is_holdout, "?").otherwise(F.col("bank_type"))
    )
    rerun_df = bank_type.train_and_evaluate(
        relabelled_df.repartition(3), TRAINING_CUT_OFF, str(tmp_path / "b")
    )
    expected = [(row[0], row[-1]) for row in predictions]
    assert_rows_equal(collect_rows(rerun_df, "label_id", "predicted_type"), expected)

    uppercase_rows = [(label_id, name.upper()) for label_id, name, *_ in predictions]
    uppercase_df = create_df(spark, "id bigint, bank_name string", uppercase_rows)
    classified_df = bank_type.classify(
        PipelineModel.load(str(tmp_path / "a")), uppercase_df
    )
    assert_rows_equal(collect_rows(classified_df, "id", "predicted_type"), expected)


@pytest.mark.parametrize("earlier_type", [None, "PSU"])
def test_bank_type_model_handles_zero_or_one_training_label(
    spark, tmp_path, earlier_type
):
    before_cutoff = month("2024-12")
    rows = [
        {
            "label_id": 1,
            "bank_name": "?",
            "bank_type": earlier_type,
            "labelled_on": before_cutoff,
        },
        {
            "label_id": 2,
            "bank_name": " New ",
            "bank_type": "SFB",
            "labelled_on": TRAINING_CUT_OFF,
        },
        {
            "label_id": 3,
            "bank_name": " ",
            "bank_type": "SFB",
            "labelled_on": TRAINING_CUT_OFF,
        },
    ]
    labels_df = table(spark, "bank_labels", rows)
    predictions_df = bank_type.train_and_evaluate(
        labels_df, TRAINING_CUT_OFF, str(tmp_path / "model")
    )
    assert_rows_equal(predictions_df, [(2, "New", "SFB", earlier_type)])


def test_large_vocabulary_is_not_truncated(spark):
    def make_bank_name(bank_idx: int) -> str:
        return " ".join(f"w{bank_idx}x{token_idx}" for token_idx in range(30))

    rows = [
        (make_bank_name(bank_idx), ("PSU", "SFB")[bank_idx % 2])
        for bank_idx in range(1000)
    ]
    labels_df = create_df(spark, "bank_name string, bank_type string", rows)
    for num_partitions in (2, 5):
        predictions_df = bank_type.classify(
            bank_type.train(labels_df.repartition(num_partitions)), labels_df
        )
        assert_rows_equal(
            collect_rows(predictions_df, "bank_name", "predicted_type"), rows
        )


def test_reclassification_prefers_known_banks_then_latest_label_then_model(spark):
    names = ["Listed", "Labelled", "labelled", " Labelled"]
    banks_df = create_df(spark, to_ddl(INPUT_SCHEMAS["stored_banks"]), enumerate(names))
    known_banks_df = table(
        spark, "known_banks", [{"bank_name": "Listed", "bank_type": "PSU"}]
    )
    label_history = [
        ("Listed", "RRB", 1),
        ("Labelled ", "SFB", 3),
        ("Labelled", "RRB", 2),
    ]
    label_history.append(("Labelled", None, 4))
    rows = [
        (label_id, name, label, month(f"2024-0{month_num}"))
        for label_id, (name, label, month_num) in enumerate(label_history)
    ]
    labels_df = create_df(spark, to_ddl(INPUT_SCHEMAS["bank_labels"]), rows)
    assert_rows_equal(
        bank_type.reclassify_banks(None, banks_df, known_banks_df, labels_df),
        [
            (0, "Listed", "known", "PSU", None),
            (1, "Labelled", "label", "SFB", None),
            (2, "labelled", "model", None, None),
            (3, " Labelled", "model", None, None),
        ],
    )


def test_reclassification_preserves_ids_and_mostly_agrees_with_labels(spark, data_dir):
    rows = collect_rows(models.retype_stored_banks(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        collect_rows(read_table(spark, data_dir, "stored_banks")),
    )
    assert all(
        assigned and assigned == predicted
        for *_, source, assigned, predicted in rows
        if source == "model"
    )
    assert (
        np.mean(
            [
                assigned == predicted
                for *_, source, assigned, predicted in rows
                if source == "label"
            ]
        )
        >= 0.8
    )


def test_segments_are_compact_and_deterministic(spark, data_dir):
    rows = collect_rows(models.segment_banks(spark, data_dir))
    points, labels = (
        np.array([row[2:5] for row in rows]),
        np.array([row[5] for row in rows]) - 1,
    )
    points /= points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2

    shuffle_conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.enabled": False,
    }
    with temporary_settings(spark, shuffle_conf):
        assert_rows_equal(models.segment_banks(spark, data_dir), rows, tolerance=0)


@pytest.mark.parametrize("declines", [[], [1.0], [1.0, 1.0], [5.0, 1.0, 101.0, None]])
def test_segmentation_handles_fewer_banks_than_clusters(spark, declines):
    rows = [
        {
            "bank_name": str(i),
            "td_pct": rate,
            "bd_pct": 0.1,
            "reversal_success_pct": 100.0,
        }
        for i, rate in enumerate(declines)
    ]
    segmented_df = segments.segment_banks(table(spark, "bank_quality", rows))
    expected = [(rate, 1 if rate == 1 else 2) for rate in declines if rate in (1, 5)]
    assert_rows_equal(collect_rows(segmented_df, "td_pct", "segment"), expected)


def test_breach_model_beats_both_baselines_without_data_leakage(
    spark, data_dir, tmp_path
):
    banks_df = bank_rows(read_table(spark, data_dir, "bank_quality"), ["td_pct"])
    scored_df = breach.train_and_test(banks_df, TRAINING_CUT_OFF, str(tmp_path / "a"))
    previous_rate, outcome, probability = np.array(
        [row[3:] for row in collect_rows(scored_df)]
    ).T
    train_df = breach.build_examples(banks_df).filter(
        F.col("report_month") < TRAINING_CUT_OFF
    )
    predictions = (
        probability,
        np.mean(collect_rows(train_df, "breached")),
        previous_rate > 1,
    )
    model_error, *baseline_errors = (
        np.mean((predicted - outcome) ** 2) for predicted in predictions
    )
    assert len(outcome) >= 1000 and 0 <= probability.min() <= probability.max() <= 1
    assert model_error < min(baseline_errors)

    is_march = F.col("report_month") == month("2025-03")
    is_march_or_later = F.col("report_month") >= month("2025-03")
    perturbed_df = banks_df.withColumn(
        "td_pct", F.col("td_pct") + F.when(is_march_or_later, 50).otherwise(0)
    )
    saved_model = LogisticRegressionModel.load(str(tmp_path / "a"))
    columns = ("network_id", "bank_name", "probability")
    rescored_df = breach.score(saved_model, breach.build_examples(perturbed_df))
    assert_rows_equal(
        collect_rows(rescored_df.filter(is_march), *columns),
        collect_rows(scored_df.filter(is_march), *columns),
    )


@pytest.mark.parametrize(
    ("first", "rate", "probability"),
    [("2024-12", 0.2, 0.5), ("2024-11", 0.2, 0), ("2024-11", 2.0, 1)],
)
def test_breach_model_handles_single_class_or_empty_training_set(
    spark, tmp_path, first, rate, probability
):
    months = [
        period for period in month_range(first, 3) if period <= TRAINING_CUT_OFF
    ] + [month("2025-03")]
    rows = [
        {"bank_name": "A", "report_month": period, "td_pct": rate} for period in months
    ]
    history_df = table(spark, "bank_quality", rows)
    scored_df = breach.train_and_test(
        history_df, TRAINING_CUT_OFF, str(tmp_path / "model")
    )
    assert_rows_equal(
        scored_df, [(1, "A", TRAINING_CUT_OFF, rate, rate > 1, probability)]
    )
