import numpy as np
import pytest

from tests.support import (
    KEY,
    assert_beats_weekday_means,
    load_clean_history,
    to_pandas,
    rmse,
)
from tillcast.plans import models

DAILY_FORECASTS = [models.recursive_forecast, models.direct_weekly_forecast]


@pytest.fixture(params=["sample_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def complete_week_sales(data_dir):
    """Return total sales per seven-day store-week after the forecast origin, for stores with history by that date."""
    history = load_clean_history(data_dir)
    holdout = history[
        (history.age < 42) & history.store_id.isin(history.store_id[history.age >= 42])
    ]
    weekly_sales = holdout.groupby(
        ["store_id", (6 - holdout.age // 7).rename("week")]
    ).sales
    return weekly_sales.sum()[weekly_sales.size() == 7]


@pytest.mark.parametrize("query", DAILY_FORECASTS)
def test_daily_strategies_beat_weekday_means(spark, data_dir, query):
    assert_beats_weekday_means(to_pandas(query(spark, data_dir)), data_dir)


def test_weekly_totals_have_low_median_error(spark, data_dir):
    weekly = to_pandas(models.multi_output_forecast(spark, data_dir)).query(
        "actual_total > 0"
    )
    assert (weekly.predicted_total / weekly.actual_total - 1).abs().median() < 0.15


@pytest.mark.parametrize("query", [*DAILY_FORECASTS, models.multi_output_forecast])
def test_sales_after_origin_do_not_leak_into_predictions(
    spark, chain_dir, tampered_dir, query
):
    results = [query(spark, path) for path in (chain_dir, tampered_dir)]
    original, tampered = (
        to_pandas(result, *result.columns[:2]).iloc[:, -1] for result in results
    )
    assert np.allclose(original, tampered, atol=1e-6)


@pytest.mark.parametrize("query", DAILY_FORECASTS)
def test_all_edge_case_rows_after_origin_get_predictions(spark, odd_dir, query):
    scored = to_pandas(query(spark, odd_dir), *KEY)
    holdout = load_clean_history(odd_dir).query("age < 42")
    assert scored[KEY].values.tolist() == holdout[KEY].values.tolist()
    assert scored.week.tolist() == (6 - holdout.age // 7).tolist()
    assert np.isfinite(scored.predicted).all() and (scored.predicted >= 0).all()


def test_stores_with_training_data_get_six_week_forecasts_even_if_long_closed(
    spark, odd_dir
):
    weekly = to_pandas(
        models.multi_output_forecast(spark, odd_dir), "store_id", "week"
    ).set_index(["store_id", "week"])
    store_ids = sorted(set(load_clean_history(odd_dir).query("age >= 42").store_id))
    assert weekly.index.tolist() == [
        (store_id, week) for store_id in store_ids for week in range(1, 7)
    ]
    assert (
        weekly.actual_total.dropna().to_dict() == complete_week_sales(odd_dir).to_dict()
    )
    assert (weekly.predicted_total >= 0).all()


def test_strategies_are_compared_on_the_same_store_weeks(spark, sample_dir):
    scores = to_pandas(models.strategy_comparison(spark, sample_dir), "rmse")
    actual = complete_week_sales(sample_dir)
    assert set(zip(scores.n, scores.actual_total)) == {(len(actual), actual.sum())}
    assert scores.is_best.tolist() == [True, False, False]
    assert (scores.mae < actual.mean() / 5).all()
    direct_totals = (
        to_pandas(models.direct_weekly_forecast(spark, sample_dir))
        .groupby(["store_id", "week"])
        .predicted.sum()
    )
    assert scores.set_index("strategy").rmse["direct"] == pytest.approx(
        rmse(actual, direct_totals[actual.index])
    )
