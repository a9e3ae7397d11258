"""Individual job steps, exposed so that analysts can query intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import (
    cleaning,
    evaluation,
    features,
    ordering,
    outlook,
    patterns,
    periods,
    profiling,
)
from tillcast.plans.evaluation import MODEL_LEADERBOARD_SQL
from tillcast.plans.features import FEATURE_TABLE_SQL
from tillcast.plans.planning import WEEKLY_SUMMARY_SQL
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import FLAG_COLUMNS, STORE_DAY_KEYS
from tillcast.sources import csv_files
from tillcast.sources.scratch import create_scratch_folder


def clean_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw reports with valid sales, including superseded and duplicate reports."""
    return cleaning.filter_valid_sales(InputTables(spark, data_dir).reports).select(
        "report_id", *STORE_DAY_KEYS, "sales"
    )


USABLE_REPORTS_SQL = (
    "SELECT report_id, store_id, trade_date, sales FROM store_history WHERE sales >= 0"
)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned history with remarks to CSV, sorted by store and date, and read it back."""
    history = ordering.sort_series(
        InputTables(spark, data_dir).history("customers", "remark"), by_store=True
    )
    return csv_files.write_csv(history, f"{create_scratch_folder(spark)}/history")


EXPORTED_HISTORY_SQL = f"{COMMON_CTES_SQL} SELECT store_id, trade_date, sales, customers, remark FROM history"


def append_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training, validation and horizon rows, filling missing columns with null."""
    tables = InputTables(spark, data_dir)
    history = periods.with_holdout_split(
        tables.history("customers", *FLAG_COLUMNS), tables.last_date
    )
    return periods.append_horizon(history, tables.horizon)


TIMELINE_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, trade_date, sales, customers, is_open, promo, school_holiday, split, NULL AS horizon_id FROM history
UNION ALL
SELECT store_id, trade_date, NULL, NULL, is_open, promo, school_holiday, 'horizon', horizon_id FROM horizon_days
"""


def trailing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily totals for the last eight weeks, the baseline for comparing a new forecast."""
    tables = InputTables(spark, data_dir)
    return patterns.daily_totals(
        periods.filter_trailing_period(tables.history(), tables.last_date, weeks=8)
    )


RECENT_TOTALS_SQL = f"""{COMMON_CTES_SQL}
SELECT trade_date, count(*) AS stores, sum(sales)::BIGINT AS total_sales FROM history WHERE age <= 56 GROUP BY ALL
"""


def series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide daily training totals in the ``ds``/``y`` format used by time-series libraries."""
    tables = InputTables(spark, data_dir)
    return periods.build_training_series(
        periods.with_holdout_split(
            patterns.daily_totals(tables.history()), tables.last_date
        )
    )


TRAINING_SERIES_SQL = f"""{COMMON_CTES_SQL}
SELECT trade_date AS ds, sum(sales)::BIGINT AS y FROM history WHERE split = 'train' GROUP BY ALL
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature table column to show why rows are dropped from training."""
    tables = InputTables(spark, data_dir)
    return profiling.profile_nulls(
        features.build_feature_table(tables.history(), tables.profiles)
    )


MISSING_FEATURES_SQL = f"""
WITH features AS ({FEATURE_TABLE_SQL})
SELECT column_name, missing, round_even(100 * missing / (SELECT nullif(count(*), 0) FROM features), 2) AS missing_pct
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE split)) FROM features) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
"""


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain's two busiest days of the week and whether average sales are higher on weekends."""
    return patterns.staffing_days(InputTables(spark, data_dir).history())


CHAIN_STAFFING_SQL = f"""{COMMON_CTES_SQL}
SELECT list(name ORDER BY mean DESC, dayofweek)[1] AS staff_day_1,
       list(name ORDER BY mean DESC, dayofweek)[2] AS staff_day_2,
       avg(mean) FILTER (dayofweek >= 5) AS weekend_avg, avg(mean) FILTER (dayofweek < 5) AS weekday_avg,
       if(weekend_avg > weekday_avg, 'Higher', 'Lower') AS weekend_demand
FROM (SELECT dayofweek, dayname(trade_date) AS name, avg(sales) AS mean FROM history GROUP BY ALL)
"""


def horizon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid forecasts whose date is in the horizon, regardless of store."""
    tables = InputTables(spark, data_dir)
    return periods.filter_horizon_dates(tables.forecasts, tables.horizon)


HORIZON_FORECASTS_SQL = f"{COMMON_CTES_SQL} FROM forecasts WHERE trade_date IN (SELECT trade_date FROM horizon_days)"


def align_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid forecasts to actual sales on store and date."""
    return InputTables(spark, data_dir).pairs()


FORECAST_PAIRS_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, trade_date, model_name, issued_on, predicted, sales FROM pairs
"""


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top two weeks by forecast sales, along with its peak weekly demand."""
    group_cols = ["model_name"]
    daily = outlook.aggregate_daily_forecast(
        InputTables(spark, data_dir).outlook, group_cols
    )
    return outlook.get_peak_weeks(
        outlook.summarize_weekly_forecast(daily, group_cols), group_cols
    )


PEAK_WEEKS_SQL = f"""
SELECT model_name, max(week) FILTER (week_rank = 1) AS stock_week_1, max(week) FILTER (week_rank = 2) AS stock_week_2,
       max(total_sales) AS peak_demand
FROM ({WEEKLY_SUMMARY_SQL}) GROUP BY model_name
"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, RMSE and MAPE of the model with the lowest RMSE."""
    leaderboard = evaluation.build_model_leaderboard(
        InputTables(spark, data_dir).pairs()
    )
    return evaluation.select_best_model(leaderboard).select(
        "model_name", "rmse", "mape"
    )


BEST_MODEL_SQL = f"SELECT model_name, rmse, mape FROM ({MODEL_LEADERBOARD_SQL}) ORDER BY rmse, model_name LIMIT 1"


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the leaderboard metrics as rounded strings with thousands separators."""
    leaderboard = evaluation.build_model_leaderboard(
        InputTables(spark, data_dir).pairs()
    )
    decimals = evaluation.REPORT_DECIMALS
    return evaluation.format_metrics(
        leaderboard.select("model_rank", "model_name", *decimals), decimals
    )


COMPARISON_TEXT_SQL = f"""
SELECT model_rank, model_name, format('{{:,}}', round_even(rmse, 0)::HUGEINT) AS rmse,
       format('{{:,}}', round_even(mae, 0)::HUGEINT) AS mae, format('{{:,.2f}}', mape) AS mape,
       format('{{:,.4f}}', r2) AS r2
FROM ({MODEL_LEADERBOARD_SQL})
"""
