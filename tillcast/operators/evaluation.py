"""Evaluate forecasts against actual sales.

``predictions`` are store-day rows with a ``model_name``, its ``predicted`` value and the actual ``sales``.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    floor,
    lit,
    log10,
    month,
    percentile,
    percentile_approx,
    stddev_samp,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillcast.functions.calendar import days_before, week_number
from tillcast.functions.metrics import METRICS, error_metrics, percent_error
from tillcast.functions.text import format_measure
from tillcast.functions.windows import lag_by_days
from tillcast.operators.ordering import rank_by
from tillcast.operators.partitioning import by_store
from tillcast.operators.periods import filter_to_date_range
from tillcast.settings import ACCEPTABLE_MAPE, HORIZON_DAYS, STORE_DAY_KEYS, YEAR_DAYS

# Decimal places shown for each metric in reports.
REPORT_DECIMALS = {"rmse": 0, "mae": 0, "mape": 2, "r2": 4}


def join_actuals(
    forecasts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecasts to actuals on store and date; only the forecast date range is read and cleaned."""
    return forecasts.join(filter_to_date_range(history, forecasts), STORE_DAY_KEYS, how)


def build_model_leaderboard(predictions: DataFrame) -> DataFrame:
    """Compute all metrics and log-scaled errors per model, and rank the models by ascending RMSE."""
    scores = predictions.groupBy("model_name").agg(*error_metrics(*METRICS))
    return add_log_metrics(scores).withColumn(
        "model_rank", rank_by("rmse", "model_name")
    )


def add_log_metrics(scores: DataFrame) -> DataFrame:
    """Add log10 error metrics to compare models across orders of magnitude; zero errors yield null."""
    return scores.withColumns(
        {f"log_{name}": log10(name) for name in ("rmse", "mae", "mape")}
    )


def select_best_model(leaderboard: DataFrame) -> DataFrame:
    """Return the top-ranked row of the leaderboard."""
    return leaderboard.filter(col("model_rank") == 1)


def format_metrics(df: DataFrame, decimals: dict[str, int]) -> DataFrame:
    """Format the named columns as display strings with the given number of decimal places."""
    return df.withColumns(
        {name: format_measure(col(name), places) for name, places in decimals.items()}
    )


def compare_actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    """Compare total predicted and actual sales over the same stores, per model and date."""
    return (
        predictions.groupBy("model_name", "trade_date")
        .agg(
            count("*").alias("stores"),
            F.sum("sales").alias("actual_sales"),
            F.sum("predicted").alias("predicted_sales"),
        )
        .withColumn("ratio", try_divide("predicted_sales", "actual_sales"))
    )


def compute_error_by_store(predictions: DataFrame) -> DataFrame:
    """Compute metrics per store and model, flagging each store's best model and those with acceptable MAPE."""
    return (
        predictions.groupBy("store_id", "model_name")
        .agg(*error_metrics("rmse", "mae", "mape", "r2"))
        .withColumn("is_best", rank_by("rmse", "model_name", within=["store_id"]) == 1)
        .withColumn("acceptable", coalesce(col("mape") < ACCEPTABLE_MAPE, lit(False)))
    )


def compute_error_by_horizon_week(predictions: DataFrame) -> DataFrame:
    """Compute metrics per model and forecast lead time in weeks, including MAPE relative to week 1."""
    week_1_mape = F.max(when(col("weeks_ahead") == 1, col("mape"))).over(
        Window.partitionBy("model_name")
    )
    return (
        predictions.filter(col("trade_date") > col("issued_on"))
        .groupBy(
            "model_name",
            week_number(datediff("trade_date", "issued_on")).alias("weeks_ahead"),
        )
        .agg(*error_metrics("rmse", "mae", "mape"))
        .withColumn("mape_vs_week_1", try_divide("mape", week_1_mape))
    )


def estimate_error_quantiles(
    predictions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each model's median and tail percent error, with a rank error of at most n / ``accuracy``."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    error = percent_error(col("sales"), col("predicted"))
    quantiles = percentile_approx(error, list(levels.values()), accuracy)
    return (
        predictions.filter(col("sales") != 0)
        .groupBy("model_name")
        .agg(
            count("*").alias("n"),
            *[quantiles[index].alias(name) for index, name in enumerate(levels)],
            F.max(error).alias("max_error"),
        )
    )


def analyze_residuals(predictions: DataFrame) -> DataFrame:
    """Summarize residuals by model, weekday and promotion; a positive residual is an underforecast."""
    residual = col("sales") - col("predicted")
    return predictions.groupBy(
        "model_name",
        weekday("trade_date").alias("dayofweek"),
        col("promo").eqNullSafe(1).alias("on_promo"),
    ).agg(
        count("*").alias("n"),
        avg(residual).alias("mean_residual"),
        stddev_samp(residual).alias("std_residual"),
        F.min(residual).alias("min_residual"),
        F.max(residual).alias("max_residual"),
        avg((residual > 0).cast("int")).alias("under_share"),
    )


def add_prediction_intervals(
    forecasts: DataFrame, predictions: DataFrame, keys: list[str], level: float = 0.8
) -> DataFrame:
    """Add an empirical prediction interval that covers ``level`` of each series' past residuals.

    ``keys`` identify a series, which has one residual per date; ``n`` is the residual count.
    """
    tail_prob = (1 - level) / 2
    intervals = predictions.groupBy(*keys).agg(
        count("*").alias("n"),
        percentile(col("sales") - col("predicted"), [tail_prob, 1 - tail_prob]).alias(
            "band"
        ),
    )
    return forecasts.join(intervals, keys, "left").select(
        *forecasts.columns,
        coalesce("n", lit(0)).alias("n"),
        (col("predicted") + col("band")[0]).alias("lower_bound"),
        (col("predicted") + col("band")[1]).alias("upper_bound"),
    )


def backtest_baselines(
    history: DataFrame, last_date: dt.date | None, days: int = HORIZON_DAYS
) -> DataFrame:
    """Run a rolling-origin backtest of three baselines, with origins spaced ``days`` apart.

    The baselines are the store's weekday mean, its monthly mean, and its sales 52 weeks earlier.
    Each row belongs to one origin and uses expanding means over all earlier origins, so every
    origin is evaluated in a single pass.
    """
    end_date = days_before(last_date, 0)
    steps_back = floor(datediff(end_date, "trade_date") / days).cast("int") + 1

    def average_before_origin(*season_cols):
        origin_window = Window.partitionBy("store_id", *season_cols).orderBy(
            unix_date("origin_date")
        )
        return avg("sales").over(
            origin_window.rangeBetween(Window.unboundedPreceding, -1)
        )

    known_at_origin = datediff("trade_date", "origin_date") <= YEAR_DAYS
    baselines = {
        "year_ago": when(known_at_origin, lag_by_days("sales", YEAR_DAYS)).cast(
            "double"
        ),
        "weekday_avg": average_before_origin(weekday("trade_date")),
        "month_avg": average_before_origin(month("trade_date")),
    }
    return (
        history.select(
            *STORE_DAY_KEYS,
            "sales",
            date_sub(end_date, steps_back * days).alias("origin_date"),
        )
        .transform(by_store)
        .withColumns(baselines)
        .unpivot(["origin_date", "sales"], list(baselines), "method", "predicted")
        .filter(col("predicted").isNotNull())
        .groupBy("origin_date", "method")
        .agg(*error_metrics("rmse", "mae", "mape"))
    )
