"""Forecast each network's volume from its history with a log-scale damped trend and seasonality.

The model is fitted with window functions, so all networks are fitted at once after one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.operators.selection import union_by_name
from paytally.operators.series import MONTH_NO, build_month_window
from paytally.schemas import MONTH_KEY

# Fit the linear trend on the latest year of observations, so seasonal errors cancel out.
TREND_MONTHS = 12
# Fraction of the previous month's growth retained at each forecast step.
DAMPING = 0.9
# Minimum observations in a month's centred 13-month window to use it for seasonal estimation.
_MIN_NEIGHBOURS = 10
# Bound on log values that keeps exp() from overflowing or underflowing a double.
_MAX_LOG = 700.0


def _predict(monthly_df: DataFrame) -> DataFrame:
    """Fit on ``known_mn``; return rows where it is null with ``baseline_mn`` and ``forecast_mn``."""
    df, window = build_month_window(monthly_df, ["network_id"], "month")
    observed_month = F.when(F.isnotnull("known_mn"), F.col(MONTH_NO))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    forward_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    df = df.withColumns(
        {
            "ahead": F.col(MONTH_NO) - F.max(observed_month).over(full_window),
            "baseline_mn": F.max_by("known_mn", observed_month).over(full_window),
            "is_recent": F.count("known_mn").over(forward_window) <= TREND_MONTHS,
            "is_launch_year": F.row_number().over(window) <= 12,
            "level": F.log("known_mn"),
        }
    )

    horizon = F.col("ahead")
    level = F.col("level")
    centred_window = window.rangeBetween(-6, 6)
    local_trend = F.regr_intercept(level, horizon).over(centred_window)
    local_trend += F.regr_slope(level, horizon).over(centred_window) * horizon
    residual = F.when(
        F.count(level).over(centred_window) >= _MIN_NEIGHBOURS, level - local_trend
    )
    season_window = Window.partitionBy("network_id", F.month("month"))
    # Launch-year growth is highly nonlinear, so its residuals are used only as a fallback.
    post_launch_residual = F.when(~F.col("is_launch_year"), F.col("swing"))
    estimates = (
        F.median(column).over(season_window)
        for column in (post_launch_residual, "swing")
    )
    df = df.withColumn("swing", residual).withColumn(
        "season", F.coalesce(*estimates, F.lit(0.0))
    )

    deseasonalised = F.when(F.col("is_recent"), level - F.col("season"))
    intercept = F.coalesce(
        F.regr_intercept(deseasonalised, horizon).over(full_window),
        F.log("baseline_mn"),
    )
    slope = F.coalesce(
        F.regr_slope(deseasonalised, horizon).over(full_window), F.lit(0.0)
    )
    damped_horizon = DAMPING * (1 - F.pow(F.lit(DAMPING), horizon)) / (1 - DAMPING)
    log_forecast = intercept + slope * damped_horizon + F.col("season")
    clipped = F.greatest(F.least(log_forecast, F.lit(_MAX_LOG)), F.lit(-_MAX_LOG))
    return df.withColumn("forecast_mn", F.exp(clipped)).filter(F.isnull("known_mn"))


def forecast_ahead(series_df: DataFrame, months: int = 3) -> DataFrame:
    """Forecast volume for ``months`` months after each network's last positive-volume month."""
    history_df = series_df.filter(F.col("volume_mn") > 0)
    history_df = history_df.select(*MONTH_KEY, F.col("volume_mn").alias("known_mn"))
    last_month_df = history_df.groupBy("network_id").agg(
        F.max("month").alias("last_month")
    )
    steps_df = last_month_df.withColumn(
        "step", F.explode(F.lit(list(range(1, months + 1))))
    )
    future_df = steps_df.select(
        "network_id", F.add_months("last_month", "step").alias("month")
    )
    return _predict(union_by_name([history_df, future_df])).select(
        *MONTH_KEY, "forecast_mn"
    )


def backtest(
    series_df: DataFrame, holdout_months: int = 3, min_months: int = 27
) -> DataFrame:
    """Hold out each network's latest positive-volume months and forecast them from earlier ones.

    Networks with fewer than ``min_months`` positive-volume months are excluded. ``baseline_mn``
    is the naive forecast: the last volume before the holdout period.
    """
    network_window = Window.partitionBy("network_id")
    positive_df = series_df.filter(F.col("volume_mn") > 0).withColumns(
        {
            "history": F.count("*").over(network_window),
            "from_end": F.row_number().over(network_window.orderBy(F.desc("month"))),
        }
    )
    train_volume = F.when(F.col("from_end") > holdout_months, F.col("volume_mn"))
    monthly_df = positive_df.filter(F.col("history") >= min_months).withColumn(
        "known_mn", train_volume
    )
    return _predict(monthly_df).select(
        *MONTH_KEY, F.col("volume_mn").alias("actual_mn"), "baseline_mn", "forecast_mn"
    )


def backtest_errors(results_df: DataFrame) -> dict[str, float | None]:
    """Return the median absolute relative error of the forecast and the baseline."""
    errors = (
        F.percentile_approx(
            F.abs(F.col(f"{name}_mn") / F.col("actual_mn") - 1), 0.5
        ).alias(name)
        for name in ("forecast", "baseline")
    )
    return results_df.agg(*errors).first().asDict()
