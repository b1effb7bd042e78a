"""Predict the probability that a bank's technical decline rate exceeds 1% from prior months."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.analytics.declines import BREACH_THRESHOLD_PCT
from paytally.models.store import save_model
from paytally.operators.selection import filter_latest_period
from paytally.operators.series import lag_months, build_month_window
from paytally.schemas import NETWORK_BANK_KEY, QUALITY_KEY
from paytally.storage.scratch import stage

log = logging.getLogger(__name__)

# Clip rates to this range before the log transform to limit the impact of outages and typos.
_LOWEST_PCT, _HIGHEST_PCT = 0.1, 3.0


def build_examples(bank_df: DataFrame) -> DataFrame:
    """Build labelled examples whose ``history`` features use prior months only.

    A month is included only if both it and the previous month have a non-null ``td_pct``.
    """
    df, bank_window = build_month_window(
        bank_df.dropna(subset="td_pct"), NETWORK_BANK_KEY, "report_month"
    )
    breached = F.col("td_pct") > BREACH_THRESHOLD_PCT
    clipped = F.least(F.greatest("td_pct", F.lit(_LOWEST_PCT)), F.lit(_HIGHEST_PCT))
    df = df.withColumns({"level": F.log(clipped), "label": breached.cast("double")})

    quarter_window = bank_window.rangeBetween(-3, -1)
    history_window = bank_window.rangeBetween(Window.unboundedPreceding, -1)
    # Adding one to the month count shrinks short histories toward the threshold.
    smoothed_count = F.count("*").over(history_window) + 1
    features = F.array(
        lag_months("level", 1, bank_window),
        lag_months("label", 1, bank_window),
        F.avg("level").over(quarter_window),
        F.sum("level").over(history_window) / smoothed_count,
        (F.sum("label").over(history_window) + 0.5) / smoothed_count,
        1 / smoothed_count,
    )
    return df.select(
        *NETWORK_BANK_KEY,
        "report_month",
        lag_months("td_pct", 1, bank_window).alias("previous_td_pct"),
        breached.alias("breached"),
        features.alias("history"),
    ).dropna(subset="previous_td_pct")


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of :func:`build_examples`."""
    features_df = train_df.select(
        array_to_vector(F.col("history")).alias("features"),
        F.col("breached").cast("double").alias("label"),
    )
    return LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=50, tol=1e-5
    ).fit(features_df)


def score(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Score :func:`build_examples` output, replacing ``history`` with a breach ``probability``."""
    # Scoring with column expressions uses codegen and sends only the weights to the executors.
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = (
        sum(F.col("history")[index] * weight for index, weight in weights)
        + model.intercept
    )
    # Round for reproducibility: trailing digits depend on the gradient aggregation order.
    return examples_df.withColumn(
        "probability", F.round(1 / (1 + F.exp(-log_odds)), 6)
    ).drop("history")


def mean_squared_errors(
    scored_df: DataFrame, training_rate: float
) -> dict[str, float | None]:
    """Return the MSE of the model, the constant-rate baseline and the previous-month baseline."""
    predictions = {
        "model": F.col("probability"),
        "training_rate": F.lit(training_rate),
        "last_month": (F.col("previous_td_pct") > BREACH_THRESHOLD_PCT).cast("double"),
    }
    label = F.col("breached").cast("double")
    errors = (
        F.avg((pred - label) ** 2).alias(name) for name, pred in predictions.items()
    )
    return scored_df.agg(*errors).first().asDict()


def train_and_test(bank_df: DataFrame, cutoff_date: date, model_path: str) -> DataFrame:
    """Train on months before the cutoff, score the rest, and save the model with its metrics."""
    examples_df = stage(build_examples(bank_df))
    train_df = examples_df.filter(F.col("report_month") < cutoff_date)
    holdout_df = examples_df.filter(F.col("report_month") >= cutoff_date)
    training_rate = train_df.agg(F.avg(F.col("breached").cast("double"))).first()[0]
    if training_rate is None:
        log.warning("no examples before %s, so no model was trained", cutoff_date)
        return holdout_df.drop("history").withColumn("probability", F.lit(0.5))

    model = train(train_df)
    scored_df = score(model, holdout_df)
    metrics = {"mean_squared_errors": mean_squared_errors(scored_df, training_rate)}
    save_model(examples_df.sparkSession, model, model_path, metrics)
    return scored_df


def score_next_month(model_path: str, bank_df: DataFrame) -> DataFrame:
    """Score each bank with a saved model for the month after its network's latest month."""
    rates_df = bank_df.dropna(subset="td_pct")
    # Features use prior months only, so the carried-forward rate cannot leak into the prediction.
    next_month_df = filter_latest_period(rates_df, ["network_id"], "report_month")
    next_month_df = next_month_df.withColumn(
        "report_month", F.add_months("report_month", 1)
    )
    examples_df = build_examples(rates_df.unionByName(next_month_df)).join(
        next_month_df, list(QUALITY_KEY), "left_semi"
    )
    return score(LogisticRegressionModel.load(model_path), examples_df.drop("breached"))
