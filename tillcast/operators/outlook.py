"""Daily and weekly aggregations of store-day forecasts for planning.

A forecast week is seven consecutive forecast dates, counted from the first; it is not a calendar
week, and the last one may be partial. ``group_cols`` lists the columns that identify a forecast,
such as ``model_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from tillcast.functions.calendar import days_before, week_number
from tillcast.functions.numeric import is_finite
from tillcast.functions.text import format_measure
from tillcast.operators.joins import lookup_join, with_scalars
from tillcast.operators.ordering import rank_by
from tillcast.operators.periods import distinct_dates
from tillcast.settings import STORE_DAY_KEYS

STOCK_UP_WEEKS = 2


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop duplicate rows and rows with a null or non-finite prediction."""
    return forecasts.filter(is_finite("predicted")).distinct()


def get_latest_forecast_run(forecasts: DataFrame) -> DataFrame:
    """Return the rows with the latest ``issued_on``, including invalid ones."""
    latest_issue_date = forecasts.agg(F.max("issued_on")).first()[0]
    return forecasts.filter(col("issued_on") == days_before(latest_issue_date, 0))


def get_current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the valid forecasts from the latest run."""
    return filter_valid_forecasts(get_latest_forecast_run(forecasts))


def forecast_week(group_cols: Sequence[str] = ()) -> Column:
    """Return the forecast week number. Assumes one row per date within each group."""
    return week_number(rank_by("trade_date", within=group_cols))


def aggregate_daily_forecast(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the store count, total predicted sales and forecast week for each date."""
    return (
        predictions.groupBy(*group_cols, "trade_date")
        .agg(count("*").alias("stores"), F.sum("predicted").alias("predicted_sales"))
        .withColumn("week", forecast_week(group_cols))
    )


def summarize_weekly_forecast(
    daily: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each forecast week's coverage and the sum, mean, min and max of its daily totals."""
    return daily.groupBy(*group_cols, "week").agg(
        F.min("trade_date").alias("first_date"),
        count("*").cast("int").alias("days"),
        F.sum("stores").alias("store_days"),
        F.sum("predicted_sales").alias("total_sales"),
        avg("predicted_sales").alias("avg_daily_sales"),
        F.min("predicted_sales").alias("min_daily"),
        F.max("predicted_sales").alias("max_daily"),
    )


def rank_weeks(weekly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank weeks by total sales, flag the stock-up weeks and format the total for reporting.

    Totals are rounded to cents so that floating-point summation order cannot break a tie.
    """
    total = F.round("total_sales", 2)
    return weekly.withColumn(
        "week_rank", rank_by(total.desc(), "week", within=group_cols)
    ).withColumns(
        {
            "stock_up": col("week_rank") <= STOCK_UP_WEEKS,
            "total_text": format_measure(total),
        }
    )


def get_peak_weeks(weekly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the top two weeks by unrounded total sales, and the demand in the top week."""

    def week_at_rank(rank: int) -> Column:
        return F.max(when(col("week_rank") == rank, col("week")))

    return (
        weekly.withColumn(
            "week_rank", rank_by(desc("total_sales"), "week", within=group_cols)
        )
        .groupBy(*group_cols)
        .agg(
            week_at_rank(1).alias("stock_week_1"),
            week_at_rank(2).alias("stock_week_2"),
            F.max("total_sales").alias("peak_demand"),
        )
    )


def compute_forecast_totals(
    daily: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each forecast's date range and the sum, mean, min and max of its daily totals."""
    return daily.groupBy(*group_cols).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").cast("int").alias("days"),
        F.sum("predicted_sales").alias("forecast_total"),
        avg("predicted_sales").alias("forecast_avg"),
        F.min("predicted_sales").alias("forecast_min"),
        F.max("predicted_sales").alias("forecast_max"),
    )


def with_forecast_week(forecasts: DataFrame) -> DataFrame:
    """Add the forecast week to each store-day. Weeks are numbered per model, across all stores."""
    join_keys = ["model_name", "trade_date"]
    week_lookup = (
        forecasts.select(join_keys)
        .distinct()
        .withColumn("week", forecast_week(["model_name"]))
    )
    return lookup_join(forecasts, week_lookup, join_keys, "inner")


def build_store_stock_plan(
    forecasts: DataFrame, weeks: int = STOCK_UP_WEEKS
) -> DataFrame:
    """Return the forecast weeks with the highest demand for each model and store."""
    group_cols = ["model_name", "store_id"]
    return (
        with_forecast_week(forecasts)
        .groupBy(*group_cols, "week")
        .agg(
            count("*").cast("int").alias("days"),
            F.round(F.sum("predicted"), 2).alias("week_sales"),
        )
        .withColumn("week_rank", rank_by(desc("week_sales"), "week", within=group_cols))
        .filter(col("week_rank") <= weeks)
        .select(*group_cols, "week_rank", "week", "days", "week_sales")
    )


def run_sanity_checks(forecast_run: DataFrame, horizon: DataFrame) -> DataFrame:
    """Count data quality issues per model. A forecast passes if it is complete, finite and non-negative."""
    requests = horizon.groupBy(*STORE_DAY_KEYS).agg(
        count("*").alias("requests"), bool_or(col("is_open") == 0).alias("closed")
    )
    horizon_dates = distinct_dates(horizon).withColumn("on_horizon", lit(True))
    predicted = when(is_finite("predicted"), col("predicted"))
    counts = (
        forecast_run.distinct()
        .join(requests, STORE_DAY_KEYS, "left")
        .join(broadcast(horizon_dates), "trade_date", "left")
        .groupBy("model_name")
        .agg(
            count("*").alias("delivered"),
            count("on_horizon").alias("on_horizon_dates"),
            count_if(col("requests").isNull()).alias("unrequested"),
            count_if(predicted.isNull()).alias("unusable"),
            count_if(predicted < 0).alias("negative"),
            count_if((predicted > 0) & col("closed")).alias("sold_while_closed"),
            coalesce(F.sum("requests"), lit(0)).alias("answered"),
        )
    )
    return (
        with_scalars(counts, horizon.agg(count("*").alias("requested")))
        .withColumn("missing", col("requested") - col("answered"))
        .withColumn("passed", greatest("unusable", "negative", "missing") == 0)
        .drop("requested", "answered")
    )
