"""Date-based splits and filters: holdout, trailing weeks, forecast horizon and future dates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from tillcast.functions.calendar import days_before
from tillcast.settings import HORIZON_DAYS, HORIZON_WEEKS


def with_holdout_split(
    df: DataFrame, last_date: dt.date | None, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Add ``split``: 'train' before the cutoff (``last_date`` minus ``weeks``), otherwise 'valid'."""
    is_training = col("trade_date") < days_before(last_date, 7 * weeks)
    return df.withColumn("split", when(is_training, "train").otherwise("valid"))


def split_train_valid(
    df: DataFrame, last_date: dt.date | None, weeks: int = HORIZON_WEEKS
) -> tuple[DataFrame, DataFrame]:
    """Return the train and validation sets of ``with_holdout_split``, using date filters that push down."""
    train_df = df.filter(col("trade_date") < days_before(last_date, 7 * weeks))
    return train_df, filter_trailing_period(df, last_date, weeks)


def filter_trailing_period(
    df: DataFrame, last_date: dt.date | None, weeks: int
) -> DataFrame:
    """Keep rows from ``weeks`` before ``last_date`` through ``last_date``, both inclusive."""
    return df.filter(
        col("trade_date").between(
            days_before(last_date, 7 * weeks), days_before(last_date, 0)
        )
    )


def append_horizon(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Union history with horizon rows, whose ``split`` is set to 'horizon'. Missing columns are null."""
    return history.unionByName(
        horizon.withColumn("split", lit("horizon")), allowMissingColumns=True
    )


def distinct_dates(df: DataFrame) -> DataFrame:
    """Return the distinct ``trade_date`` values."""
    return df.select("trade_date").distinct()


def filter_horizon_dates(df: DataFrame, horizon: DataFrame) -> DataFrame:
    """Keep rows on horizon dates, regardless of store. The broadcast is small, at one row per date."""
    return df.join(
        broadcast(distinct_dates(horizon)), "trade_date", "left_semi"
    ).select(df.columns)


def filter_to_date_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep rows within the date range of ``reference_df``, enabling data skipping in the scan."""
    first_date, last_date = reference_df.agg(
        F.min("trade_date"), F.max("trade_date")
    ).first()
    return df.filter(
        col("trade_date").between(days_before(first_date, 0), days_before(last_date, 0))
    )


def date_span_aggs() -> list[Column]:
    """Return aggregate expressions for the first date, last date and their difference in days."""
    first = F.min("trade_date")
    last = F.max("trade_date")
    return [
        first.alias("first_date"),
        last.alias("last_date"),
        datediff(last, first).alias("span_days"),
    ]


def summarize_splits(df: DataFrame) -> DataFrame:
    """Compute the row count, distinct store and date counts, and date span of each ``split``."""
    return df.groupBy("split").agg(
        count("*").alias("row_count"),
        count_distinct("store_id").alias("stores"),
        count_distinct("trade_date").alias("dates"),
        *date_span_aggs(),
    )


def build_training_series(daily: DataFrame) -> DataFrame:
    """Return the training split of the daily totals as a time series with columns ``ds`` and ``y``."""
    return daily.filter(col("split") == "train").select(
        col("trade_date").alias("ds"), col("total_sales").alias("y")
    )


def build_future_calendar(history: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Extend each store's sales series by ``days`` dates past its own last date, with null sales."""
    is_last_date = col("trade_date") == F.max("trade_date").over(
        Window.partitionBy("store_id")
    )
    return (
        history.withColumn("reach", when(is_last_date, days).otherwise(0))
        .withColumn("days_ahead", explode(sequence(lit(0), "reach")))
        .select(
            "store_id",
            date_add("trade_date", "days_ahead").alias("ds"),
            when(col("days_ahead") == 0, col("sales")).alias("y"),
            "days_ahead",
        )
    )
