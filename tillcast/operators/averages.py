"""Historical store averages: features that, unlike lags, are available for any future date."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    month,
    struct,
    weekday,
    when,
)

from tillcast.operators.features import align_features
from tillcast.operators.joins import join_by_store
from tillcast.operators.partitioning import by_store
from tillcast.operators.periods import append_horizon, with_holdout_split
from tillcast.sources.scratch import materialize


def build_average_table(history: DataFrame, periods: dict[str, Column]) -> DataFrame:
    """Return one row per store with its day count and overall, weekday and monthly mean sales per period."""

    def summarize_period(sales_col: str) -> Column:
        def average_by(date_part: str, values: range) -> Column:
            return array(
                *[
                    expr(f"avg({sales_col}) FILTER (WHERE {date_part} = {value})")
                    for value in values
                ]
            )

        return struct(
            count(sales_col).alias("days"),
            avg(sales_col).alias("mean"),
            average_by("dayofweek", range(7)).alias("weekday_means"),
            average_by("month", range(1, 13)).alias("month_means"),
        )

    # Repartition the narrow rows by store first. With many partitions a store has about one row in
    # each, so partial aggregation would widen every row to twenty means without shrinking the shuffle.
    return (
        by_store(history)
        .withColumns({"dayofweek": weekday("trade_date"), "month": month("trade_date")})
        .withColumns(
            {name: when(in_period, col("sales")) for name, in_period in periods.items()}
        )
        .groupBy("store_id")
        .agg(*[summarize_period(name).alias(name) for name in periods])
    )


@dataclass(frozen=True)
class StoreAverages:
    """Per-store averages for one period of ``build_average_table``, plus the mean over all its sales rows."""

    table: DataFrame
    overall: float | None

    @classmethod
    def fit(cls, history: DataFrame) -> "StoreAverages":
        """Compute and materialize the averages of ``history``."""
        return cls._fit_periods(history, {"whole": lit(True)})[0]

    @classmethod
    def fit_split(
        cls, history: DataFrame, last_date: dt.date | None
    ) -> list["StoreAverages"]:
        """Compute the training-period and full-history averages in a single pass."""
        periods = {"training": col("split") == "train", "whole": lit(True)}
        return cls._fit_periods(with_holdout_split(history, last_date), periods)

    @classmethod
    def _fit_periods(
        cls, history: DataFrame, periods: dict[str, Column]
    ) -> list["StoreAverages"]:
        table = materialize(build_average_table(history, periods))
        means = [
            expr(f"try_divide(sum({name}.mean * {name}.days), sum({name}.days))")
            for name in periods
        ]
        return [
            cls(table.select("store_id", f"{name}.*").filter("days > 0"), overall_mean)
            for name, overall_mean in zip(periods, table.agg(*means).first())
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``store_avg``, ``store_weekday_avg`` and ``store_month_avg`` to history or horizon rows.

        A missing average falls back to the store mean, then to the overall mean.
        ``weekday_basis`` records which of the three levels supplied the weekday average.
        """
        joined = join_by_store(
            df, self.table.select("store_id", struct("*").alias("_means"))
        )
        store_avg = col("_means.mean")
        weekday_avg = get("_means.weekday_means", weekday("trade_date"))
        month_avg = get("_means.month_means", month("trade_date") - 1)
        fallback = coalesce(store_avg, lit(self.overall))
        basis = when(weekday_avg.isNotNull(), "store_weekday").when(
            store_avg.isNotNull(), "store"
        )
        return joined.select(
            *df.columns,
            coalesce(weekday_avg, fallback).alias("store_weekday_avg"),
            coalesce(month_avg, fallback).alias("store_month_avg"),
            fallback.alias("store_avg"),
            basis.otherwise("overall").alias("weekday_basis"),
        )


def build_horizon_safe_features(
    history: DataFrame, horizon: DataFrame, last_date: dt.date | None
) -> DataFrame:
    """Combine training, validation and horizon rows, using only features available at forecast time.

    History rows use training-period averages, so validation sales never leak into a feature.
    Horizon rows use full-history averages.
    """
    history = align_features(history, horizon)
    train_avgs, full_avgs = StoreAverages.fit_split(history, last_date)
    past = train_avgs.attach(with_holdout_split(history, last_date))
    future = full_avgs.attach(horizon)
    return append_horizon(past, future).drop("store_avg", "weekday_basis")


def predict_baseline(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Predict each horizon row as its store's mean on that weekday, with no fitted model."""
    predicted = coalesce("store_weekday_avg", lit(0.0))
    return (
        StoreAverages.fit(history)
        .attach(horizon)
        .select(*horizon.columns, predicted.alias("predicted"))
    )
