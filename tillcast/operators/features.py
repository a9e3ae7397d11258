"""Feature engineering, selection, imputation and scaling, and labels for the forecast horizon."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc,
    lit,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillcast.functions.calendar import calendar_features, days_before
from tillcast.functions.numeric import finite_or_null, is_finite, has_variation
from tillcast.functions.windows import (
    sum_if_complete,
    past_sales_features,
    store_window,
)
from tillcast.operators.ordering import rank_by
from tillcast.operators.periods import append_horizon
from tillcast.operators.stores import with_store_measures
from tillcast.settings import (
    FLAG_COLUMNS,
    HORIZON_WEEKS,
    LAGS,
    DEFAULT_FLAGS,
    ROLLING_WINDOWS,
    ROW_ID_COLUMNS,
    STORE_DAY_KEYS,
)

LOOKBACK_ROWS = max(*LAGS, *ROLLING_WINDOWS)


def build_feature_table(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add numeric store attributes and calendar, lag and rolling features to ``history``."""
    window_features = past_sales_features(store_window())
    # Only the narrow history is shuffled and sorted; the other features are added afterwards.
    df = with_store_measures(history.withColumns(window_features), profiles)
    df = df.withColumns(calendar_features())
    return df.select(
        *[name for name in df.columns if name not in window_features], *window_features
    )


def build_horizon_lag_features(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Add lag and rolling features from history to horizon rows, filling unavailable values with 0.

    Sales in the horizon are unknown, so rows further ahead have more zero-filled features;
    ``zero_filled`` counts them.
    """
    join_keys = ["horizon_id", *STORE_DAY_KEYS]
    # Duplicates of a store-day beyond the lookback length have no sales in their window and do not
    # affect later rows' features. They skip the window and are zero-filled after the join below.
    duplicate_rank = rank_by("horizon_id", within=STORE_DAY_KEYS)
    capped_horizon = horizon.select(*join_keys, duplicate_rank.alias("repeat")).filter(
        col("repeat") <= LOOKBACK_ROWS
    )
    combined = append_horizon(
        _get_lookback_history(history.select(*STORE_DAY_KEYS, "sales"), horizon),
        capped_horizon,
    )

    features = past_sales_features(
        store_window().orderBy("trade_date", asc_nulls_first("horizon_id"))
    )
    features_df = (
        combined.withColumns(features)
        .filter(col("split") == "horizon")
        .select(*join_keys, *features)
    )
    null_count = reduce(add, [col(name).isNull().cast("int") for name in features])
    return fill_missing(
        horizon.join(features_df, join_keys, "left").withColumn(
            "zero_filled", null_count
        ),
        features,
    )


def _get_lookback_history(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return each store's last ``LOOKBACK_ROWS`` rows before the horizon starts, plus all later history."""
    horizon_start = days_before(horizon.agg(F.min("trade_date")).first()[0], 0)
    lookback = get_latest_rows(
        history.filter(col("trade_date") < horizon_start), LOOKBACK_ROWS
    )
    return lookback.unionByName(history.filter(col("trade_date") >= horizon_start))


def get_latest_rows(history: DataFrame, num_rows: int) -> DataFrame:
    """Return each store's latest ``num_rows`` rows. Spark applies the limit both before and after the shuffle."""
    recency_rank = rank_by(desc("trade_date"), within=["store_id"])
    return (
        history.withColumn("_age", recency_rank)
        .filter(col("_age") <= num_rows)
        .drop("_age")
    )


def build_horizon_labels(history: DataFrame, weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Label each store-day with the total sales of each following week, or null if the week is incomplete."""
    totals = [
        sum_if_complete("sales", 7 * k - 6, 7 * k).alias(f"week_{k}")
        for k in range(1, weeks + 1)
    ]
    return history.select(*STORE_DAY_KEYS, *totals)


def select_features(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns other than the target, row IDs and ``exclude``."""
    excluded = {"sales", *ROW_ID_COLUMNS, *exclude}
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name.lower() not in excluded]


def get_flag_columns(df: DataFrame) -> list[str]:
    """Return the open, promotion and school holiday flag columns present in ``df``."""
    return [name for name in FLAG_COLUMNS if name in df.columns]


def fill_default_flags(df: DataFrame) -> DataFrame:
    """Fill null flags with their defaults: open, no promotion and no school holiday."""
    return df.withColumns(
        {
            name: coalesce(name, lit(DEFAULT_FLAGS[name]))
            for name in get_flag_columns(df)
        }
    )


def align_features(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Keep only the target and the columns also present in the horizon, to prevent target leakage."""
    return history.select(
        [name for name in history.columns if name == "sales" or name in horizon.columns]
    )


def is_complete(columns: Iterable[str]) -> Column:
    """Return a condition that is true if all ``columns`` are finite, and false or null otherwise."""
    return reduce(and_, [is_finite(name) for name in columns])


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of ``columns``."""
    return df.filter(is_complete(columns))


def fill_missing(df: DataFrame, columns: Iterable[str], value: int = 0) -> DataFrame:
    """Replace null and non-finite values in ``columns`` with ``value``."""
    return df.withColumns(
        {name: coalesce(finite_or_null(name), lit(value)) for name in columns}
    )


def fit_scaling(
    train_df: DataFrame, columns: list[str]
) -> dict[str, tuple[float | None, float]]:
    """Return the mean and population standard deviation (1 if constant) of each column's finite values."""
    statistics = []
    for name in columns:
        value = finite_or_null(name)
        stddev = when(has_variation(value), stddev_pop(value)).otherwise(1.0)
        statistics.append(struct(avg(value), stddev))
    return {
        name: tuple(stats)
        for name, stats in zip(columns, train_df.agg(*statistics).first())
    }


def standard_scale(
    df: DataFrame, scaling: dict[str, tuple[float | None, float]]
) -> DataFrame:
    """Add a standardized ``z_`` column for each column in ``scaling``; missing values yield null."""
    return df.withColumns(
        {
            f"z_{name}": (finite_or_null(name) - lit(mean).cast("double")) / stddev
            for name, (mean, stddev) in scaling.items()
        }
    )
