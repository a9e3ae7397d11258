"""Historical sales analysis: seasonality, promotions, holidays, area growth and per-store time series diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.exploration import run_exploration
from tillcast.operators import patterns, series
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.sources.scratch import create_scratch_folder


def sales_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return chain-wide daily sales with their moving average and split."""
    history_path = InputTables(spark, data_dir).path("store_history")
    return run_exploration(spark, history_path, create_scratch_folder(spark)).reports[
        "daily_sales"
    ]


DAILY_SALES_SQL = f"""{COMMON_CTES_SQL}
SELECT trade_date, count(*) AS stores, sum(sales)::BIGINT AS total_sales,
       if(row_number() OVER dates >= 7, avg(sum(sales)) OVER (dates ROWS 6 PRECEDING), NULL) AS moving_avg_7, split
FROM history GROUP BY trade_date, split
WINDOW dates AS (ORDER BY trade_date)
"""


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and total sales by month of year and flag the top three months."""
    return patterns.monthly_profile(InputTables(spark, data_dir).history())


MONTHLY_PROFILE_SQL = f"""{COMMON_CTES_SQL}, months AS (
    SELECT month(trade_date)::INT AS month, strftime(trade_date, '%b') AS month_name, count(*) AS store_days,
           sum(sales)::BIGINT AS total_sales, avg(sales) AS avg_sales
    FROM history GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY avg_sales DESC, month)::INT AS month_rank, month_rank <= 3 AS is_top FROM months
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of sales by day of week and flag the top three days."""
    return patterns.weekday_profile(InputTables(spark, data_dir).history())


WEEKDAY_PROFILE_SQL = f"""{COMMON_CTES_SQL}, days AS (
    SELECT dayofweek, dayname(trade_date) AS day_name, count(*) AS store_days, avg(sales) AS avg_sales,
           stddev_samp(sales) AS std_sales
    FROM history GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY avg_sales DESC, dayofweek)::INT AS day_rank, day_rank <= 3 AS is_top FROM days
"""


def store_staffing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's two busiest days of the week and whether average sales are higher on weekends."""
    return patterns.staffing_days(InputTables(spark, data_dir).history(), ["store_id"])


STORE_STAFFING_SQL = f"""{COMMON_CTES_SQL}, days AS (
    SELECT store_id, dayofweek, dayname(trade_date) AS name, avg(sales) AS mean FROM history GROUP BY ALL
)
SELECT store_id, list(name ORDER BY mean DESC, dayofweek)[1] AS staff_day_1,
       list(name ORDER BY mean DESC, dayofweek)[2] AS staff_day_2,
       avg(mean) FILTER (dayofweek >= 5) AS weekend_avg, avg(mean) FILTER (dayofweek < 5) AS weekday_avg,
       if(weekend_avg > weekday_avg, 'Higher', 'Lower') AS weekend_demand
FROM days GROUP BY store_id
"""


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales lift on promotion days."""
    return patterns.promotion_impact(
        InputTables(spark, data_dir).history("is_open", "promo")
    )


PROMOTION_IMPACT_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, count(*) FILTER (promo = 1) AS promo_days, avg(sales) FILTER (promo = 1) AS promo_avg,
       count(*) FILTER (promo = 0) AS regular_days, avg(sales) FILTER (promo = 0) AS regular_avg,
       100 * (promo_avg / nullif(regular_avg, 0) - 1) AS lift_pct
FROM history WHERE is_open = 1 AND promo IN (0, 1) GROUP BY store_id
"""


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lift by holiday name, relative to each store's non-holiday day-of-week averages."""
    tables = InputTables(spark, data_dir)
    return patterns.holiday_effects(
        tables.history("is_open"), tables.profiles, tables.holidays
    )


HOLIDAY_EFFECTS_SQL = f"""{COMMON_CTES_SQL}, kept AS (
    SELECT DISTINCT store_id, holiday_date AS trade_date,
           coalesce(nullif(lower(trim(holiday_name, ' ')), ''), 'unnamed') AS holiday_name
    FROM holiday_calendar JOIN profiles USING (area_code)
), ordinary AS (
    SELECT store_id, dayofweek, avg(sales) AS expected
    FROM history ANTI JOIN kept USING (store_id, trade_date) GROUP BY ALL
)
SELECT holiday_name, count(*) AS store_days, count(*) FILTER (is_open = 1) AS open_days,
       sum(sales)::BIGINT AS total_sales, sum(expected) AS expected_sales,
       100 * (total_sales / nullif(expected_sales, 0) - 1) AS lift_pct,
       100 * (sum(sales) FILTER (is_open = 1) / nullif(sum(expected) FILTER (is_open = 1), 0) - 1) AS open_lift_pct
FROM history JOIN kept USING (store_id, trade_date) JOIN ordinary USING (store_id, dayofweek)
GROUP BY holiday_name
"""


def declining_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like growth by area and month and flag declining sales."""
    tables = InputTables(spark, data_dir)
    return patterns.like_for_like_growth(tables.history(), tables.profiles)


AREA_GROWTH_SQL = f"""{COMMON_CTES_SQL}
SELECT coalesce(area_code, 'unknown') AS area_code, date_trunc('month', a.trade_date)::DATE AS month_start,
       count(DISTINCT a.store_id) AS stores, count(*) AS store_days, sum(a.sales)::BIGINT AS total_sales,
       sum(b.sales)::BIGINT AS year_ago_sales, 100 * (total_sales - year_ago_sales) / year_ago_sales AS growth_pct,
       total_sales < year_ago_sales AS declining
FROM history a JOIN history b ON a.store_id = b.store_id AND a.trade_date = b.trade_date + 364
LEFT JOIN profiles p ON p.store_id = a.store_id
WHERE a.sales > 0 AND b.sales > 0 GROUP BY 1, 2
"""


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's sales into trend, weekly seasonality and residual."""
    return series.decompose_seasonality(InputTables(spark, data_dir).history())


SEASONAL_DECOMPOSITION_SQL = f"""{COMMON_CTES_SQL}, smoothed AS (
    SELECT *, if(count(*) OVER around = 7, avg(sales) OVER around, NULL) AS trend FROM history
    WINDOW around AS (PARTITION BY store_id ORDER BY age RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), effects AS (
    SELECT store_id, dayofweek, avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY store_id) AS seasonal
    FROM smoothed GROUP BY store_id, dayofweek
)
SELECT store_id, trade_date, sales, trend, seasonal, sales - trend - seasonal AS residual
FROM smoothed JOIN effects USING (store_id, dayofweek)
"""


def store_trend_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend and run a Dickey-Fuller stationarity test for each store."""
    return series.compute_trend_and_stationarity(InputTables(spark, data_dir).history())


TREND_STATIONARITY_SQL = f"""{COMMON_CTES_SQL}, steps AS (
    SELECT store_id, sales, trade_date - min(trade_date) OVER series AS day,
           (lag(sales) OVER series)::HUGEINT AS x, sales - x AS y
    FROM history WINDOW series AS (PARTITION BY store_id ORDER BY trade_date)
), sums AS (
    SELECT store_id, count(*) AS n, if(n > 1, regr_slope(sales, day), NULL) AS slope,
           if(n > 1, regr_intercept(sales, day), NULL) AS intercept,
           count(x) * sum(x * x) - sum(x) * sum(x) AS xx, count(x) * sum(x * y) - sum(x) * sum(y) AS xy,
           count(x) * sum(y * y) - sum(y) * sum(y) AS yy
    FROM steps GROUP BY store_id
)
SELECT store_id, n, slope, intercept,
       CASE WHEN n >= 4 AND xx * yy > xy * xy THEN xy * sqrt((n - 3) / (xx * yy - xy * xy)) END AS df_stat,
       df_stat < -2.86 AS stationary
FROM sums
"""


def store_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales autocorrelation at lags of 1 to 28 days."""
    return series.compute_autocorrelation(InputTables(spark, data_dir).history())


AUTOCORRELATION_SQL = f"""{COMMON_CTES_SQL}, lagged AS (
    SELECT a.store_id, lag_days, b.sales AS x, if(b.sales IS NULL, NULL, a.sales) AS y
    FROM (SELECT store_id, trade_date, sales, unnest(range(1, 29))::INT AS lag_days FROM history) a
    LEFT JOIN history b ON a.store_id = b.store_id AND b.trade_date = a.trade_date - lag_days
)
SELECT store_id, lag_days, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM lagged GROUP BY ALL
"""
