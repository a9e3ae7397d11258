"""Per-store seasonal ARIMA with automatic order selection.

Spark fills each store's gaps, selects its differencing orders and computes the differenced series,
all within one shuffle by store. A grouped-map UDF then selects the ARMA orders of each series by
AICc, estimating each candidate with the two-stage regression of Hannan and Rissanen (1982).
Seasonal lags are additive rather than multiplicative, which keeps every fit linear.
Prediction intervals are calibrated on in-sample forecast errors from weekly rolling origins.
"""

from dataclasses import dataclass
from itertools import product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_add,
    datediff,
    desc,
    floor,
    lead,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    var_pop,
    weekday,
    when,
)

from tillcast.functions.numeric import clip_to_non_negative
from tillcast.functions.windows import store_window
from tillcast.operators.series import DICKEY_FULLER_CRITICAL, fill_missing_days
from tillcast.session import register_pickle_by_value, get_parallelism
from tillcast.settings import HORIZON_DAYS, STORE_DAY_KEYS
from tillcast.sources.schemas import store_id_type

register_pickle_by_value(__name__)

SEASONAL_PERIOD = 7

# The (p, q, P, Q) search grid, and the minimum number of observations required per coefficient.
CANDIDATE_ORDERS = list(product(range(4), range(3), range(3), range(2)))
OBSERVATIONS_PER_COEFFICIENT = 5

# The fraction of variance that weekdays must explain for a series to be treated as seasonal.
SEASONAL_STRENGTH = 0.05
MIN_ERROR_SAMPLES = 30

_SCHEMA = (
    "store_id {store}, last_date date, ar_order bigint, diff_order bigint, ma_order bigint, "
    "seasonal_ar_order bigint, seasonal_diff_order bigint, seasonal_ma_order bigint, "
    "means array<double>, margins array<double>"
)


def auto_arima_forecast(
    history: DataFrame, days: int = HORIZON_DAYS, level: float = 0.8
) -> DataFrame:
    """Forecast ``days`` ahead of each store's last date, with model orders and a ``level`` prediction interval."""

    def forecast_store(store_table: pa.Table) -> pa.Table:
        return _forecast_store(days, level, store_table)

    partitioned = history.select(*STORE_DAY_KEYS, "sales").repartition(
        get_parallelism(history.sparkSession), "store_id"
    )
    filled = fill_missing_days(shorten_gaps(partitioned))
    series = difference_series(
        filled.select(*STORE_DAY_KEYS, col("filled_sales").alias("sales"))
    )
    fitted = series.groupBy("store_id").applyInArrow(
        forecast_store, _SCHEMA.format(store=store_id_type(history))
    )

    mean = col("mean")
    margin = col("margins")[col("index")]
    return fitted.select("*", posexplode("means").alias("index", "mean")).select(
        "store_id",
        (col("index") + 1).alias("days_ahead"),
        date_add("last_date", col("index") + 1).alias("trade_date"),
        *[col(name).cast("int") for name in fitted.columns if name.endswith("_order")],
        clip_to_non_negative(mean).alias("predicted"),
        clip_to_non_negative(mean - margin).alias("lower_bound"),
        clip_to_non_negative(mean + margin).alias("upper_bound"),
    )


def shorten_gaps(history: DataFrame) -> DataFrame:
    """Remove whole weeks from each store's date gaps by shifting earlier rows forward.

    All rows and their weekdays are preserved. Gap filling then adds at most six days per row,
    even if a report is dated centuries ago.
    """
    gap_days = datediff(lead("trade_date").over(store_window()), "trade_date") - 1
    reverse_window = Window.partitionBy("store_id").orderBy(desc("trade_date"))
    shift_days = (SEASONAL_PERIOD * F.sum("silent_weeks").over(reverse_window)).cast(
        "int"
    )
    with_gap_weeks = history.withColumn(
        "silent_weeks", coalesce(floor(gap_days / SEASONAL_PERIOD), lit(0))
    )
    return with_gap_weeks.withColumn(
        "trade_date", date_add("trade_date", shift_days)
    ).drop("silent_weeks")


def difference_series(series: DataFrame) -> DataFrame:
    """Add baseline sales (``usual``), differencing orders and ``stationary`` values to each gap-free series.

    The baseline is the store mean, or the weekday mean for a seasonal series. Deviations from it are
    differenced at lag 1 and then at lag 7, only where a Dickey-Fuller test fails to reject a unit
    root at that lag. Series shorter than two weeks are not differenced.
    """
    store_partition = Window.partitionBy("store_id")
    sales = col("sales")
    n_obs = count("*").over(store_partition)

    def apply_differencing(
        df: DataFrame, lag: int, order_col: str, is_eligible: Column
    ) -> DataFrame:
        value = col("stationary")
        lagged = col("earlier")
        std_product = stddev_pop(lagged).over(store_partition) * stddev_pop(
            value - lagged
        ).over(store_partition)
        r = try_divide(
            covar_pop(lagged, value - lagged).over(store_partition), std_product
        )
        is_stationary = (r < 0) & (
            r * r * (n_obs - lag - 2) > DICKEY_FULLER_CRITICAL**2 * (1 - r * r)
        )
        return (
            df.withColumn("earlier", F.lag(value, lag).over(store_window()))
            .withColumn(
                order_col, when(is_stationary, 0).when(is_eligible, 1).otherwise(0)
            )
            .withColumn(
                "stationary", when(col(order_col) == 1, value - lagged).otherwise(value)
            )
        )

    has_min_history = n_obs >= 2 * SEASONAL_PERIOD
    is_seasonal = var_pop("usual").over(store_partition) > SEASONAL_STRENGTH * var_pop(
        sales
    ).over(store_partition)
    deviations = (
        series.withColumn(
            "usual",
            avg(sales).over(Window.partitionBy("store_id", weekday("trade_date"))),
        )
        .withColumn("seasonal", has_min_history & is_seasonal)
        .withColumn(
            "usual",
            when(col("seasonal"), col("usual")).otherwise(
                avg(sales).over(store_partition)
            ),
        )
        .withColumn("stationary", sales - col("usual"))
    )
    differenced = apply_differencing(
        deviations,
        1,
        "diff_order",
        has_min_history & (var_pop("stationary").over(store_partition) > 0),
    )
    return apply_differencing(
        differenced, SEASONAL_PERIOD, "seasonal_diff_order", col("seasonal")
    ).drop("seasonal", "earlier")


@dataclass(frozen=True)
class _Arma:
    """ARMA model: y(t) = ar . lagged y + ma . lagged residuals + residual(t); coefficients start at lag 1."""

    orders: tuple[int, int, int, int]
    ar: np.ndarray
    ma: np.ndarray


def _lag_matrix(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return a matrix with one column per lag from 1 to ``max_lag``, zero-padded at the start."""
    padded = np.r_[np.zeros(max_lag), values]
    return np.lib.stride_tricks.sliding_window_view(padded, max_lag)[:-1, ::-1]


def _is_stable(coefficients: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots(np.r_[1.0, -coefficients])) < 0.999))


def _choose_arma(values: np.ndarray) -> _Arma:
    """Return the stable, invertible candidate with the lowest AICc for a zero-mean series."""
    n_obs, max_lag = len(values), 2 * SEASONAL_PERIOD
    long_ar_order = min(
        8 * SEASONAL_PERIOD, max(n_obs // OBSERVATIONS_PER_COEFFICIENT, 1)
    )
    lagged = _lag_matrix(values, long_ar_order)
    residuals = (
        values - lagged @ np.linalg.lstsq(lagged.T @ lagged, lagged.T @ values)[0]
    )
    design = np.hstack([_lag_matrix(values, max_lag), _lag_matrix(residuals, max_lag)])
    sum_squares = values @ values
    gram = design.T @ design + (1e-9 * sum_squares + 1e-12) * np.eye(2 * max_lag)
    moment = design.T @ values

    candidates = []
    for orders in CANDIDATE_ORDERS:
        p, q, seasonal_p, seasonal_q = orders
        n_params = sum(orders)
        if n_params * OBSERVATIONS_PER_COEFFICIENT > n_obs - 1:
            continue
        lags = [
            *range(1, p + 1),
            *range(SEASONAL_PERIOD, SEASONAL_PERIOD * seasonal_p + 1, SEASONAL_PERIOD),
        ]
        lags += [
            max_lag + lag
            for lag in (
                *range(1, q + 1),
                *range(
                    SEASONAL_PERIOD, SEASONAL_PERIOD * seasonal_q + 1, SEASONAL_PERIOD
                ),
            )
        ]
        indices = np.array(lags, dtype=int) - 1
        coefficients = np.zeros(2 * max_lag)
        coefficients[indices] = np.linalg.solve(
            gram[np.ix_(indices, indices)], moment[indices]
        )
        variance = max((sum_squares - coefficients @ moment) / n_obs, 1e-12)
        aicc = n_obs * np.log(variance) + 2 * n_params * n_obs / max(
            n_obs - n_params - 1, 1
        )
        candidates.append(
            (aicc, _Arma(orders, coefficients[:max_lag], coefficients[max_lag:]))
        )
    ranked = (
        model for _, model in sorted(candidates, key=lambda candidate: candidate[0])
    )
    return next(
        model for model in ranked if _is_stable(model.ar) and _is_stable(-model.ma)
    )


def _apply_ar_filter(
    inputs: np.ndarray, ar: np.ndarray, initial_values: np.ndarray
) -> np.ndarray:
    """Apply out(t) = inputs(t) + ar . lagged outputs, seeded with ``initial_values``; return the new outputs."""
    max_lag, reversed_ar = len(ar), ar[::-1].copy()
    out = np.r_[np.zeros(max_lag), initial_values, inputs]
    for t in range(max_lag + len(initial_values), len(out)):
        out[t] += reversed_ar @ out[t - max_lag : t]
    return out[max_lag + len(initial_values) :]


def _forecast_paths(
    observed: np.ndarray,
    ar: np.ndarray,
    residuals: np.ndarray,
    ma: np.ndarray,
    origins: np.ndarray,
    days: int,
) -> np.ndarray:
    """Forecast ``days`` ahead from each origin, where an origin is the number of days observed."""

    def build_lag_buffer(values: np.ndarray, max_lag: int) -> np.ndarray:
        return np.hstack(
            [
                _lag_matrix(np.r_[values, 0], max_lag)[origins, ::-1],
                np.zeros((len(origins), days)),
            ]
        )

    paths = build_lag_buffer(observed, len(ar))
    residual_paths = build_lag_buffer(residuals, len(ma))
    for day in range(days):
        t = day + len(ar)
        paths[:, t] = (
            paths[:, day:t] @ ar[::-1]
            + residual_paths[:, day : day + len(ma)] @ ma[::-1]
        )
    return paths[:, len(ar) :]


def _forecast_store(days: int, level: float, series: pa.Table) -> pa.Table:
    """Fit one store's model and return its orders, daily forecasts and prediction interval half-widths."""
    series = series.sort_by("trade_date")
    d = series["diff_order"][0].as_py()
    seasonal_d = series["seasonal_diff_order"][0].as_py()
    sales, baseline, values = (
        series[name].drop_null().to_numpy() for name in ("sales", "usual", "stationary")
    )
    model = _choose_arma(values)

    empty_state = np.zeros(0)
    residuals = _apply_ar_filter(
        values - _lag_matrix(values, len(model.ar)) @ model.ar, -model.ma, empty_state
    )
    # Multiply the AR polynomial by the differencing operators to forecast the undifferenced deviations.
    polynomial = np.r_[1.0, -model.ar]
    for lag in [1] * d + [SEASONAL_PERIOD] * seasonal_d:
        polynomial = np.convolve(polynomial, np.r_[1.0, np.zeros(lag - 1), -1.0])
    origins = np.r_[
        len(sales), np.arange(len(sales) - days, 2 * SEASONAL_PERIOD, -SEASONAL_PERIOD)
    ]
    padded_residuals = np.r_[np.zeros(len(sales) - len(residuals)), residuals]
    paths = _forecast_paths(
        sales - baseline, -polynomial[1:], padded_residuals, model.ma, origins, days
    )
    means = paths[0] + np.resize(baseline[-SEASONAL_PERIOD:], days)

    # The model gives the error growth over the horizon; past errors on days with positive sales set the scale.
    error_growth = np.sqrt(
        np.cumsum(
            _apply_ar_filter(
                np.r_[1.0, model.ma, np.zeros(days)][:days],
                -polynomial[1:],
                empty_state,
            )
            ** 2
        )
    )
    backtest_indices = origins[1:, None] + np.arange(days)
    errors = (np.abs((sales - baseline)[backtest_indices] - paths[1:]) / error_growth)[
        sales[backtest_indices] > 0
    ]
    gaussian_margin = NormalDist().inv_cdf((1 + level) / 2) * np.sqrt(
        np.mean(residuals**2)
    )
    margins = error_growth * (
        np.quantile(errors, level)
        if len(errors) >= MIN_ERROR_SAMPLES
        else gaussian_margin
    )

    p, q, seasonal_p, seasonal_q = model.orders
    return pa.table(
        {
            "store_id": series["store_id"][:1],
            "last_date": series["trade_date"][-1:],
            "ar_order": [p],
            "diff_order": [d],
            "ma_order": [q],
            "seasonal_ar_order": [seasonal_p],
            "seasonal_diff_order": [seasonal_d],
            "seasonal_ma_order": [seasonal_q],
            "means": [means],
            "margins": [margins],
        }
    )
