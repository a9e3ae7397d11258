"""Time series diagnostics and imputation for store sales. Each operator shuffles the history once, by store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillcast.functions.numeric import pearson, has_variation
from tillcast.functions.windows import sum_if_complete, lag_features, store_window
from tillcast.settings import STORE_DAY_KEYS

# The asymptotic 5% critical value of the Dickey-Fuller test with a constant.
DICKEY_FULLER_CRITICAL = -2.86

# A fit whose unexplained variance ratio is below this is perfect up to floating-point error.
_PERFECT_FIT_TOLERANCE = 1e-13


def detect_sales_outliers(history: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return trading days with sales more than ``iqr_multiplier`` IQRs outside their store's quartiles."""
    quartiles = percentile("sales", [0.25, 0.75]).over(Window.partitionBy("store_id"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    sales = col("sales")
    side = when(sales < col("lower_fence"), "low").when(
        sales > col("upper_fence"), "high"
    )
    return (
        history.filter(sales > 0)
        .withColumn("quartiles", quartiles)
        .withColumns(
            {
                "lower_fence": q1 - iqr_multiplier * (q3 - q1),
                "upper_fence": q3 + iqr_multiplier * (q3 - q1),
            }
        )
        .select(
            *STORE_DAY_KEYS, "sales", "lower_fence", "upper_fence", side.alias("side")
        )
        .filter(col("side").isNotNull())
    )


def with_missing_days(
    history: DataFrame, max_fill_days: int | None = None
) -> DataFrame:
    """Insert a row with null sales for each missing date within a store's series.

    ``max_fill_days`` caps the rows inserted per gap; callers need no more than their maximum lookback.
    """
    gap = coalesce(
        datediff(lead("trade_date").over(store_window()), "trade_date") - 1, lit(0)
    )
    return (
        history.withColumn(
            "gap", gap if max_fill_days is None else least(gap, lit(max_fill_days))
        )
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            "store_id",
            date_add("trade_date", "step").alias("trade_date"),
            when(col("step") == 0, col("sales")).alias("sales"),
        )
    )


def fill_missing_days(history: DataFrame) -> DataFrame:
    """Impute missing days with the store's weekday median, falling back to its overall median."""
    median = F.median("sales")
    candidates = {
        "observed": col("sales").cast("double"),
        "weekday_median": median.over(
            Window.partitionBy("store_id", F.weekday("trade_date"))
        ),
        "store_median": median.over(Window.partitionBy("store_id")),
    }
    fill_method = coalesce(*[when(col(name).isNotNull(), name) for name in candidates])
    return (
        with_missing_days(history)
        .withColumns(candidates)
        .select(
            *STORE_DAY_KEYS,
            coalesce(*candidates).alias("filled_sales"),
            fill_method.alias("fill_kind")
        )
    )


def decompose_seasonality(history: DataFrame) -> DataFrame:
    """Apply classical additive decomposition: centred 7-day trend, weekly seasonality and residual."""
    sales = col("sales")
    trend = col("trend")
    weekday = F.weekday("trade_date")
    window = Window.partitionBy("store_id")
    effects = array(
        *[avg(when(weekday == day, sales - trend)).over(window) for day in range(7)]
    )
    weekday_effects = [col("effects")[day] for day in range(7)]
    mean_effect = try_divide(
        sum(coalesce(effect, lit(0.0)) for effect in weekday_effects),
        sum(effect.isNotNull().cast("int") for effect in weekday_effects),
    )
    return (
        history.select(
            *STORE_DAY_KEYS,
            "sales",
            (sum_if_complete("sales", -3, 3) / 7).alias("trend")
        )
        .withColumn("effects", effects)
        .withColumn("seasonal", col("effects")[weekday] - mean_effect)
        .withColumn("residual", sales - trend - col("seasonal"))
        .drop("effects")
    )


def compute_trend_and_stationarity(history: DataFrame) -> DataFrame:
    """Fit a least-squares linear trend per store and run a Dickey-Fuller test over its consecutive rows."""
    sales = col("sales")
    day = col("day")
    prev_sales = col("previous")
    sales_diff = sales - prev_sales
    # In simple linear regression, the slope's t-statistic can be derived from the correlation.
    r = pearson(prev_sales, sales_diff)
    unexplained = 1 - r * r
    dof = count(prev_sales) - 2
    t_stat = when(
        (dof > 0) & (unexplained > _PERFECT_FIT_TOLERANCE),
        r * sqrt(try_divide(dof, unexplained)),
    )
    return (
        history.withColumns(
            {
                "day": datediff("trade_date", first("trade_date").over(store_window())),
                "previous": lag("sales").over(store_window()),
            }
        )
        .groupBy("store_id")
        .agg(
            count("*").alias("n"),
            when(has_variation(day), regr_slope(sales, day)).alias("slope"),
            when(has_variation(day), regr_intercept(sales, day)).alias("intercept"),
            t_stat.alias("df_stat"),
        )
        .withColumn("stationary", col("df_stat") < DICKEY_FULLER_CRITICAL)
    )


def compute_autocorrelation(history: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute each store's sales autocorrelation at lags of 1 to ``max_lag`` calendar days."""
    lags = lag_features(store_window(), range(1, max_lag + 1))
    sales = col("sales")
    lagged_sales = col("earlier")
    return (
        with_missing_days(history, max_lag)
        .withColumns(lags)
        .filter(sales.isNotNull())
        .select("store_id", "sales", posexplode(array(*lags)).alias("index", "earlier"))
        .groupBy("store_id", (col("index") + 1).alias("lag_days"))
        .agg(
            count(lagged_sales).alias("n"),
            pearson(sales, lagged_sales).alias("correlation"),
        )
    )
