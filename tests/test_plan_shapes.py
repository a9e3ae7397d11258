"""Test the physical plan properties that the library's performance depends on."""

import re

import pytest

from tillcast.operators.cleaning import clean_history
from tillcast.operators.features import build_feature_table
from tillcast.plans import evaluation, features, models, patterns, planning, quality
from tillcast.plans.tables import InputTables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_cleaning_uses_partial_aggregation_one_shuffle_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        clean_history(InputTables(spark, sample_dir).reports).select(
            "store_id", "sales"
        )
    )
    assert (
        count("Exchange", plan),
        count("HashAggregate", plan),
        count("Sort", plan),
    ) == (1, 2, 0)
    assert (
        "ReadSchema: struct<report_id:bigint,store_id:bigint,trade_date:date,sales:bigint>"
        in plan
    )


def test_all_lag_and_rolling_features_share_one_window(spark, sample_dir, plan_of):
    tables = InputTables(spark, sample_dir)
    plan = plan_of(build_feature_table(tables.history(), tables.profiles))
    assert (count("Window", plan), count("Sort", plan), count("Exchange", plan)) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.sales_outliers,
        quality.fill_missing_days,
        features.horizon_labels,
        features.future_calendar,
        patterns.seasonal_decomposition,
        patterns.store_trend_stationarity,
        patterns.store_autocorrelation,
        models.seasonal_autoregression_forecast,
        models.auto_arima_forecast,
    ],
)
def test_series_queries_scan_once_and_shuffle_only_to_deduplicate_and_partition_by_store(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 2)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.model_leaderboard,
        evaluation.weighted_ensemble,
        planning.forecast_diagnostics,
        planning.normalized_diagnostics,
        planning.growth_rate,
    ],
)
def test_queries_on_recent_weeks_push_down_date_filters_to_history_scan(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: struct<report_id", plan
    )
    assert pushed_filters and all(
        re.search(r"GreaterThan(OrEqual)?\(trade_date", filters)
        for filters in pushed_filters
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
