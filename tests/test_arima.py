import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_beats_weekday_means,
    load_clean_history,
    to_pandas,
    make_sales_history,
)
from tillcast.models.arima import auto_arima_forecast, shorten_gaps
from tillcast.plans import models
from tillcast.plans.tables import InputTables


def run_arima_forecast(spark, values):
    return to_pandas(
        auto_arima_forecast(
            make_sales_history(spark, {1: [float(x) for x in values]}, "double")
        ),
        "days_ahead",
    )


def test_ar1_forecast_reverts_to_mean_with_expected_interval_width(spark):
    values = [0.0]
    for shock in np.random.default_rng(1).normal(0, 10, 3000):
        values.append(0.4 * values[-1] + shock)
    result = run_arima_forecast(spark, 500 + np.array([*values, 40]))
    assert (result.diff_order[0], result.seasonal_diff_order[0]) == (0, 0)
    assert result.predicted[[0, 1, 41]].tolist() == pytest.approx(
        [516, 506.4, 500], abs=2
    )
    margins = (result.upper_bound - result.predicted)[[0, 41]].tolist()
    assert margins == pytest.approx([12.8, 12.8 / np.sqrt(1 - 0.16)], rel=0.05)


def test_random_walk_is_differenced_and_prediction_interval_widens(spark):
    values = 5000 + np.random.default_rng(2).normal(0, 10, 1000).cumsum()
    result = run_arima_forecast(spark, values)
    width = result.upper_bound - result.lower_bound
    assert result.diff_order[0] == 1 and np.allclose(
        result.predicted, values[-1], atol=10
    )
    assert width[35] / width[0] == pytest.approx(6, rel=0.2)


def test_forecast_repeats_exact_weekly_pattern(spark):
    weekly_pattern = [90, 70, 60, 65, 85, 100, 0]
    result = run_arima_forecast(spark, weekly_pattern * 10)
    assert result.seasonal_diff_order[0] == 1 and np.allclose(
        result.predicted, weekly_pattern * 6
    )


def test_edge_case_series_get_finite_six_week_forecasts(spark, odd_dir):
    result = to_pandas(models.auto_arima_forecast(spark, odd_dir))
    assert len(result) == 42 * load_clean_history(odd_dir).store_id.nunique()
    assert np.isfinite(result.upper_bound).all()
    assert result.predicted.between(result.lower_bound, result.upper_bound).all()
    assert set(result.predicted[result.store_id == 5]) == {12}


def test_highly_autocorrelated_stationary_series_is_not_differenced(spark):
    values = [0.0]
    for shock in np.random.default_rng(3).normal(0, 10, 1500):
        values.append(0.8 * values[-1] + shock)
    result = run_arima_forecast(spark, 500 + np.array([*values, 40]))
    assert result.diff_order[0] == 0 and result.predicted[41] == pytest.approx(
        500, abs=4
    )


def test_shorten_gaps_shifts_outlier_date_and_preserves_weekday(spark):
    outlier_date = dt.date(1601, 1, 3)
    history = make_sales_history(spark, {1: [5] * 30}).union(
        make_sales_history(spark, {1: [9]}, start=outlier_date)
    )
    dates = to_pandas(shorten_gaps(history), "trade_date").trade_date
    assert (dates[0], dates[30]) == (
        dt.date(2020, 1, 1),
        dt.date(2020, 2, 4),
    ) and dates[0].weekday() == outlier_date.weekday()


def test_holdout_forecast_beats_weekday_means_with_80_percent_interval_coverage(
    spark, medium_dir
):
    tables = InputTables(spark, medium_dir)
    train_df = tables.history().where(
        col("trade_date") < tables.last_date - dt.timedelta(days=42)
    )
    scored = to_pandas(auto_arima_forecast(train_df)).merge(
        load_clean_history(medium_dir)
    )
    assert_beats_weekday_means(scored, medium_dir)
    open_days = scored.query("is_open == 1")
    assert (
        0.72
        < open_days.sales.between(open_days.lower_bound, open_days.upper_bound).mean()
        < 0.88
    )
