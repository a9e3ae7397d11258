"""Jobs that build planning reports from issued forecasts."""

from pyspark.sql import SparkSession

from tillcast.jobs.common import WEEKLY_MEASURES, Output
from tillcast.operators.cleaning import clean_history, get_last_clean_date
from tillcast.operators.evaluation import (
    join_actuals,
    select_best_model,
    build_model_leaderboard,
)
from tillcast.operators.outlook import (
    get_current_forecasts,
    aggregate_daily_forecast,
    filter_valid_forecasts,
    summarize_weekly_forecast,
)
from tillcast.operators.planning import recommendations
from tillcast.sources.inputs import Layout, read_reports, read_table
from tillcast.sources.schemas import ISSUED_FORECASTS_SCHEMA


def run_export(spark: SparkSession, forecasts_path: str, folder: str) -> Output:
    """Export daily and weekly forecast CSV reports, grouped by model and issue date."""
    forecasts = filter_valid_forecasts(
        read_table(spark, forecasts_path, ISSUED_FORECASTS_SCHEMA)
    )
    output = Output(folder)
    group_keys = ["model_name", "issued_on"]
    daily = output.report(
        "daily_forecast",
        aggregate_daily_forecast(forecasts, group_keys),
        *group_keys,
        "trade_date"
    )
    weekly = summarize_weekly_forecast(daily, group_keys).select(
        *group_keys, "week", *WEEKLY_MEASURES
    )
    output.report("weekly_summary", weekly, *group_keys, "week")
    return output


def run_recommendations(
    spark: SparkSession,
    history_path: str,
    forecasts_path: str,
    folder: str,
    options: Layout = Layout(),
) -> Output:
    """Select the model with the lowest RMSE to date and write recommendations based on its current forecast."""
    reports = read_reports(spark, history_path, options)
    output = Output(folder)
    forecasts = read_table(spark, forecasts_path, ISSUED_FORECASTS_SCHEMA)
    history = clean_history(reports)
    best_model = select_best_model(
        build_model_leaderboard(
            join_actuals(filter_valid_forecasts(forecasts), history)
        )
    )
    output.report(
        "advice",
        recommendations(
            best_model,
            get_current_forecasts(forecasts),
            history,
            get_last_clean_date(reports),
        ),
    )
    return output
