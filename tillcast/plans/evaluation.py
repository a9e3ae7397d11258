"""Forecast accuracy queries for individual models and ensembles."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import ensembles
from tillcast.operators import evaluation
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import STORE_DAY_KEYS

_ERRORS_SQL = "count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(pct_error) AS mape"
_R2_SQL = "if(min(sales) < max(sales), 1 - avg(e * e) / var_pop(sales), NULL) AS r2"


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against actual sales (RMSE, MAE, both MAPE variants and R2) and rank by RMSE."""
    return evaluation.build_model_leaderboard(InputTables(spark, data_dir).pairs())


MODEL_LEADERBOARD_SQL = f"""{COMMON_CTES_SQL}, scores AS (
    SELECT model_name, {_ERRORS_SQL}, 100 - mape AS accuracy,
           if(bool_or(sales = 0 AND predicted <> 0), 'inf'::DOUBLE, mape) AS mape_unmasked, {_R2_SQL}
    FROM pairs GROUP BY model_name
)
SELECT *, log10(nullif(rmse, 0)) AS log_rmse, log10(nullif(mae, 0)) AS log_mae, log10(nullif(mape, 0)) AS log_mape,
       row_number() OVER (ORDER BY rmse, model_name)::INT AS model_rank
FROM scores
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily predicted total with the actual total for the same stores."""
    return evaluation.compare_actual_vs_predicted(InputTables(spark, data_dir).pairs())


ACTUAL_VS_PREDICTED_SQL = f"""{COMMON_CTES_SQL}
SELECT model_name, trade_date, count(*) AS stores, sum(sales)::BIGINT AS actual_sales,
       sum(predicted) AS predicted_sales, predicted_sales / nullif(actual_sales, 0) AS ratio
FROM pairs GROUP BY model_name, trade_date
"""


def error_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per store and model, and flag each store's best model."""
    return evaluation.compute_error_by_store(InputTables(spark, data_dir).pairs())


ERROR_BY_STORE_SQL = f"""{COMMON_CTES_SQL}
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rmse, model_name) = 1 AS is_best,
       mape < 20 IS TRUE AS acceptable
FROM (SELECT store_id, model_name, {_ERRORS_SQL}, {_R2_SQL} FROM pairs GROUP BY ALL)
"""


def error_by_horizon_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and horizon week, including MAPE relative to week 1."""
    return evaluation.compute_error_by_horizon_week(
        InputTables(spark, data_dir).pairs()
    )


ERROR_BY_WEEK_SQL = f"""{COMMON_CTES_SQL}, weeks AS (
    SELECT model_name, ((trade_date - issued_on + 6) // 7)::INT AS weeks_ahead, {_ERRORS_SQL}
    FROM pairs WHERE trade_date > issued_on GROUP BY ALL
)
SELECT weeks.*, weeks.mape / nullif(one.mape, 0) AS mape_vs_week_1
FROM weeks LEFT JOIN weeks one ON one.model_name = weeks.model_name AND one.weeks_ahead = 1
"""


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's percentage error."""
    return evaluation.estimate_error_quantiles(InputTables(spark, data_dir).pairs())


def residual_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's systematic bias by weekday and promotion status."""
    return evaluation.analyze_residuals(InputTables(spark, data_dir).pairs("promo"))


RESIDUAL_ANALYSIS_SQL = f"""{COMMON_CTES_SQL}
SELECT model_name, dayofweek, promo = 1 IS TRUE AS on_promo, count(*) AS n, avg(e) AS mean_residual,
       stddev_samp(e) AS std_residual, min(e) AS min_residual, max(e) AS max_residual,
       count(*) FILTER (e > 0) / count(*) AS under_share
FROM pairs GROUP BY ALL
"""


def residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 80% prediction intervals to the current forecasts, using past residuals per model and store."""
    tables = InputTables(spark, data_dir)
    current_forecasts = tables.outlook.select(
        "model_name", *STORE_DAY_KEYS, "predicted"
    )
    return evaluation.add_prediction_intervals(
        current_forecasts, tables.pairs(), ["model_name", "store_id"]
    )


RESIDUAL_INTERVALS_SQL = f"""{COMMON_CTES_SQL}, bands AS (
    SELECT model_name, store_id, count(*) AS n, quantile_cont(e, 0.1) AS low, quantile_cont(e, 0.9) AS high
    FROM pairs GROUP BY ALL
)
SELECT model_name, store_id, trade_date, predicted, coalesce(n, 0) AS n, predicted + low AS lower_bound,
       predicted + high AS upper_bound
FROM outlook LEFT JOIN bands USING (model_name, store_id)
"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the store-average and year-ago baselines with a six-week horizon."""
    tables = InputTables(spark, data_dir)
    return evaluation.backtest_baselines(tables.history(), tables.last_date)


BASELINE_BACKTEST_SQL = f"""{COMMON_CTES_SQL}, targets AS (
    SELECT *, trade_date + (age % 42 - 42)::INT AS origin_date FROM history
), guesses AS (
    SELECT t.origin_date, t.sales, avg(p.sales) FILTER (p.dayofweek = t.dayofweek) AS weekday_avg,
           avg(p.sales) FILTER (month(p.trade_date) = month(t.trade_date)) AS month_avg,
           avg(p.sales) FILTER (p.trade_date = t.trade_date - 364) AS year_ago
    FROM targets t JOIN history p ON p.store_id = t.store_id AND p.trade_date <= t.origin_date
    GROUP BY t.store_id, t.trade_date, t.origin_date, t.sales
), errors AS (
    SELECT *, sales - predicted AS e, 100 * abs(e) / nullif(sales, 0) AS pct_error
    FROM guesses UNPIVOT (predicted FOR method IN (weekday_avg, month_avg, year_ago))
)
SELECT origin_date, method, {_ERRORS_SQL} FROM errors GROUP BY ALL
"""


def weighted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the models' forecasts for each store-day, weighted by inverse historical RMSE."""
    tables = InputTables(spark, data_dir)
    return ensembles.weighted_ensemble(tables.forecasts, tables.history())


WEIGHTED_ENSEMBLE_SQL = f"""{COMMON_CTES_SQL}, weights AS (
    SELECT model_name, 1 / greatest(sqrt(avg(e * e)), 1e-9) AS weight FROM pairs GROUP BY model_name
), blends AS (
    SELECT store_id, trade_date, count(*)::INT AS models, sum(weight * predicted) / sum(weight) AS blended
    FROM forecasts JOIN weights USING (model_name) GROUP BY ALL
)
SELECT blends.*, sales FROM blends LEFT JOIN history USING (store_id, trade_date)
"""


def ensemble_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the weighted ensemble's RMSE is no worse than each base model's over the last two weeks."""
    tables = InputTables(spark, data_dir)
    return ensembles.ensemble_check(tables.pairs(), tables.last_date)


ENSEMBLE_CHECK_SQL = f"""{COMMON_CTES_SQL}, weights AS (
    SELECT model_name, 1 / greatest(sqrt(avg(e * e)), 1e-9) AS raw FROM pairs WHERE age >= 14 GROUP BY model_name
), tests AS (
    FROM pairs JOIN weights USING (model_name) WHERE age < 14
), blends AS (
    SELECT store_id, trade_date, sum(raw * predicted) / sum(raw) AS blend FROM tests GROUP BY ALL
)
SELECT model_name, raw / (SELECT sum(raw) FROM weights) AS weight, count(*) AS n, sqrt(avg(e * e)) AS model_rmse,
       sqrt(avg((sales - blend) ^ 2)) AS blend_rmse, blend_rmse <= model_rmse + 1e-6 AS blend_no_worse
FROM tests JOIN blends USING (store_id, trade_date) GROUP BY model_name, raw
"""


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of sales on the base models' forecasts and apply it to every forecast store-day."""
    tables = InputTables(spark, data_dir)
    return ensembles.stacked_ensemble(tables.forecasts, tables.history())
