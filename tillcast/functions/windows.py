"""Per-store window expressions over row-based and calendar-day frames."""

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp, unix_date, when

from tillcast.settings import LAGS, ROLLING_WINDOWS


def store_window() -> WindowSpec:
    """Return a window partitioned by store and ordered by date."""
    return Window.partitionBy("store_id").orderBy("trade_date")


def store_days(start: int, end: int) -> WindowSpec:
    """Return a per-store range window from ``start`` to ``end`` calendar days relative to the current row."""
    return (
        Window.partitionBy("store_id")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(start, end)
    )


def lag_by_days(value: Column | str, days: int) -> Column:
    """Return the store's value exactly ``days`` calendar days earlier, or null if that row is missing."""
    return F.max(value).over(store_days(-days, -days))


def sum_if_complete(value: Column | str, start: int, end: int) -> Column:
    """Sum the store's values over a range of calendar days. Return null unless every day has a value."""
    frame = store_days(start, end)
    return when(count(value).over(frame) == end - start + 1, F.sum(value).over(frame))


def lag_features(window: WindowSpec, lags: Iterable[int] = LAGS) -> dict[str, Column]:
    """Build a ``lag_k`` column for each lag, holding the sales k rows earlier in the window."""
    return {f"lag_{lag}": F.lag("sales", lag).over(window) for lag in lags}


def rolling_mean(window: WindowSpec, window_size: int) -> Column:
    """Return the mean of non-null sales over the preceding ``window_size`` rows, excluding the current row."""
    return avg("sales").over(window.rowsBetween(-window_size, -1))


def rolling_std(window: WindowSpec, window_size: int) -> Column:
    """Return the sample standard deviation over the ``rolling_mean`` frame, or null with fewer than two values."""
    return stddev_samp("sales").over(window.rowsBetween(-window_size, -1))


def past_sales_features(
    window: WindowSpec, window_sizes: Iterable[int] = ROLLING_WINDOWS
) -> dict[str, Column]:
    """Build the seven lags and six rolling statistics. They share one shuffle, sort and window pass."""
    features = lag_features(window)
    for window_size in window_sizes:
        features[f"rolling_mean_{window_size}"] = rolling_mean(window, window_size)
        features[f"rolling_std_{window_size}"] = rolling_std(window, window_size)
    return features


def moving_average(
    value: Column | str, window: WindowSpec, window_size: int = 7
) -> Column:
    """Return the trailing mean including the current row, or null with fewer than ``window_size`` values."""
    frame = window.rowsBetween(1 - window_size, 0)
    return when(count(value).over(frame) == window_size, avg(value).over(frame))
