"""Planning reports: weekly forecasts, diagnostics against recent sales, and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.publishing import run_recommendations, run_export
from tillcast.operators import outlook, planning
from tillcast.operators.averages import predict_baseline
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.sources.scratch import create_scratch_folder


def baseline_weekly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total sales for each horizon week using the store-weekday average baseline."""
    tables = InputTables(spark, data_dir)
    daily_df = outlook.aggregate_daily_forecast(
        predict_baseline(tables.history(), tables.horizon)
    )
    return (
        outlook.summarize_weekly_forecast(daily_df).drop("first_date").orderBy("week")
    )


BASELINE_OUTLOOK_SQL = f"""{COMMON_CTES_SQL}, daily AS (
    SELECT ((row_number() OVER (ORDER BY trade_date) + 6) // 7)::INT AS week, count(*) AS stores,
           sum(coalesce(w.mean, s.mean, (SELECT avg(sales) FROM history), 0)) AS total
    FROM (SELECT *, isodow(trade_date) - 1 AS dayofweek FROM horizon_days)
    LEFT JOIN (SELECT store_id, dayofweek, avg(sales) AS mean FROM history GROUP BY ALL) w USING (store_id, dayofweek)
    LEFT JOIN (SELECT store_id, avg(sales) AS mean FROM history GROUP BY ALL) s USING (store_id)
    GROUP BY trade_date
)
SELECT week, count(*)::INT AS days, sum(stores)::BIGINT AS store_days, sum(total) AS total_sales,
       avg(total) AS avg_daily_sales, min(total) AS min_daily, max(total) AS max_daily
FROM daily GROUP BY week
"""


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's forecast by week: totals, daily range, rank and a stock-up flag for the top two weeks."""
    group_cols = ["model_name"]
    weekly_df = outlook.summarize_weekly_forecast(
        outlook.aggregate_daily_forecast(
            InputTables(spark, data_dir).outlook, group_cols
        ),
        group_cols,
    )
    return outlook.rank_weeks(weekly_df, group_cols).drop("store_days")


WEEKLY_SUMMARY_SQL = f"""{COMMON_CTES_SQL}, weeks AS (
    SELECT model_name, week, min(trade_date) AS first_date, count(*)::INT AS days, sum(total) AS total_sales,
           avg(total) AS avg_daily_sales, min(total) AS min_daily, max(total) AS max_daily
    FROM (SELECT model_name, week, trade_date, sum(predicted) AS total FROM outlook GROUP BY ALL) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY round(total_sales, 2) DESC, week)::INT AS week_rank,
       week_rank <= 2 AS stock_up, format('{{:,}}', round_even(round(total_sales, 2), 0)::BIGINT) AS total_text
FROM weeks
"""


def store_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two peak weeks to stock up for and their forecast demand, per store and model."""
    return outlook.build_store_stock_plan(InputTables(spark, data_dir).outlook)


STORE_STOCK_PLAN_SQL = f"""{COMMON_CTES_SQL}, weeks AS (
    SELECT model_name, store_id, week, count(*)::INT AS days, round(sum(predicted), 2) AS week_sales
    FROM outlook GROUP BY ALL
)
SELECT model_name, store_id,
       row_number() OVER (PARTITION BY model_name, store_id ORDER BY week_sales DESC, week)::INT AS week_rank,
       week, days, week_sales
FROM weeks QUALIFY week_rank <= 2
"""


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's full forecast with the last eight weeks of sales."""
    tables = InputTables(spark, data_dir)
    return planning.forecast_diagnostics(
        tables.outlook, tables.history(), tables.last_date
    )


FORECAST_DIAGNOSTICS_SQL = f"""{COMMON_CTES_SQL}, recent AS (
    SELECT sum(sales)::DOUBLE AS actual FROM history WHERE age <= 56 GROUP BY trade_date
)
SELECT model_name, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INT AS days,
       sum(total) AS forecast_total, avg(total) AS forecast_avg, min(total) AS forecast_min,
       max(total) AS forecast_max, (SELECT avg(actual) FROM recent) AS history_avg,
       (SELECT min(actual) FROM recent) AS history_min, (SELECT max(actual) FROM recent) AS history_max,
       avg(total) / (SELECT nullif(avg(actual), 0) FROM recent) AS ratio
FROM (SELECT model_name, trade_date, sum(predicted) AS total FROM outlook GROUP BY ALL) GROUP BY model_name
"""


def normalized_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's forecast with recent sales, normalized by store count, and report both counts."""
    tables = InputTables(spark, data_dir)
    return planning.normalized_diagnostics(
        tables.outlook, tables.history(), tables.last_date
    )


NORMALIZED_DIAGNOSTICS_SQL = f"""{COMMON_CTES_SQL}, recent AS (
    SELECT avg(mean) AS level FROM (SELECT avg(sales) AS mean FROM history WHERE age <= 56 GROUP BY trade_date)
)
SELECT model_name,
       (SELECT count(DISTINCT store_id) FROM outlook o WHERE o.model_name = daily.model_name) AS forecast_stores,
       (SELECT count(DISTINCT store_id) FROM history WHERE age <= 56) AS history_stores,
       avg(mean) AS forecast_per_store, (SELECT level FROM recent) AS history_per_store,
       avg(mean) / (SELECT nullif(level, 0) FROM recent) AS ratio
FROM (SELECT model_name, trade_date, avg(predicted) AS mean FROM outlook GROUP BY ALL) daily GROUP BY model_name
"""


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each model's first four forecast weeks over the last four weeks of sales."""
    tables = InputTables(spark, data_dir)
    return planning.growth_rate(tables.outlook, tables.history(), tables.last_date)


GROWTH_RATE_SQL = f"""{COMMON_CTES_SQL}, totals AS (
    SELECT model_name, sum(predicted) AS forecast_4w,
           (SELECT sum(sales)::BIGINT FROM history WHERE age <= 28) AS actual_4w
    FROM outlook WHERE week <= 4 GROUP BY model_name
), bases AS (
    SELECT model_name, sum(sales) AS base
    FROM (SELECT DISTINCT model_name, store_id FROM outlook WHERE week <= 4) JOIN history USING (store_id)
    WHERE age < 28 GROUP BY model_name
)
SELECT totals.*, 100 * (forecast_4w - actual_4w) / nullif(actual_4w, 0) AS growth_pct,
       100 * (forecast_4w - base) / nullif(base, 0) AS comparable_growth_pct
FROM totals LEFT JOIN bases USING (model_name)
"""


def forecast_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's output in the latest forecast run against the horizon before publishing."""
    tables = InputTables(spark, data_dir)
    return outlook.run_sanity_checks(
        outlook.get_latest_forecast_run(tables.issued), tables.horizon
    )


SANITY_CHECKS_SQL = """
WITH delivery AS (
    SELECT DISTINCT * FROM issued_forecasts WHERE issued_on = (SELECT max(issued_on) FROM issued_forecasts)
), counts AS (
    SELECT model_name, count(*) AS delivered,
           count(*) FILTER (trade_date IN (SELECT trade_date FROM horizon_days)) AS on_horizon_dates,
           count(*) FILTER ((store_id, trade_date) NOT IN (
               SELECT store_id, trade_date FROM horizon_days)) AS unrequested,
           count(*) FILTER (isfinite(predicted) IS NOT TRUE) AS unusable,
           count(*) FILTER (isfinite(predicted) AND predicted < 0) AS negative,
           count(*) FILTER (isfinite(predicted) AND predicted > 0 AND (store_id, trade_date) IN (
               SELECT store_id, trade_date FROM horizon_days WHERE is_open = 0)) AS sold_while_closed,
           (SELECT count(*) FROM horizon_days h WHERE NOT EXISTS (
               FROM delivery o WHERE o.model_name = d.model_name AND o.store_id = h.store_id
               AND o.trade_date = h.trade_date)) AS missing
    FROM delivery d GROUP BY model_name
)
SELECT *, unusable + negative + missing = 0 AS passed FROM counts
"""


def forecast_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and return daily totals per forecast run, read back from the published CSV file."""
    forecasts_path = InputTables(spark, data_dir).path("issued_forecasts")
    return run_export(spark, forecasts_path, create_scratch_folder(spark)).reports[
        "daily_forecast"
    ]


DAILY_FORECAST_SQL = f"""{COMMON_CTES_SQL}
SELECT model_name, issued_on, trade_date, count(*) AS stores, sum(predicted) AS predicted_sales,
       ((row_number() OVER (PARTITION BY model_name, issued_on ORDER BY trade_date) + 6) // 7)::INT AS week
FROM forecasts GROUP BY model_name, issued_on, trade_date
"""


def planning_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate inventory, staffing and marketing recommendations using the best model's forecast."""
    tables = InputTables(spark, data_dir)
    output = run_recommendations(
        spark,
        tables.path("store_history"),
        tables.path("issued_forecasts"),
        create_scratch_folder(spark),
    )
    return output.reports["advice"]


PLANNING_ADVICE_SQL = f"""{COMMON_CTES_SQL}, winner AS (
    SELECT model_name, 100 - avg(pct_error) AS accuracy FROM pairs
    GROUP BY model_name ORDER BY avg(e * e), model_name LIMIT 1
), weeks AS (
    SELECT week, sum(predicted) AS total FROM outlook SEMI JOIN winner USING (model_name) GROUP BY week
), days AS (
    SELECT dayofweek, dayname(trade_date) AS name, avg(sales) AS mean FROM history GROUP BY ALL
), growth AS (
    SELECT 100 * (sum(total) / (SELECT nullif(sum(sales), 0) FROM history WHERE age <= 28) - 1) AS pct
    FROM weeks WHERE week <= 4
)
SELECT *, (SELECT week FROM weeks ORDER BY total DESC, week LIMIT 1) AS stock_week_1,
       (SELECT week FROM weeks ORDER BY total DESC, week LIMIT 1 OFFSET 1) AS stock_week_2,
       (SELECT max(total) FROM weeks) AS peak_demand,
       (SELECT name FROM days ORDER BY mean DESC, dayofweek LIMIT 1) AS staff_day_1,
       (SELECT name FROM days ORDER BY mean DESC, dayofweek LIMIT 1 OFFSET 1) AS staff_day_2,
       (SELECT if(avg(mean) FILTER (dayofweek >= 5) > avg(mean) FILTER (dayofweek < 5), 'Higher', 'Lower')
        FROM days) AS weekend_demand,
       (SELECT pct FROM growth) AS growth_pct, (SELECT if(pct > 0, 'retention', 'promotions') FROM growth) AS strategy
FROM winner
"""
