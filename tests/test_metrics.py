import math

import pytest
from pyspark.sql.functions import col

from tests.support import make_sales_history, collect_tuples
from tillcast.functions.metrics import METRICS, error_metrics
from tillcast.functions.text import format_measure
from tillcast.operators import outlook


def compute_metrics(spark, sales, predicted):
    df = spark.createDataFrame(
        list(zip(sales, map(float, predicted))), "sales bigint, predicted double"
    )
    return df.agg(*error_metrics(*METRICS)).first().asDict()


def test_metrics_match_known_values(spark):
    assert compute_metrics(
        spark, [100, 0, 200, 300], [110, 10, 180, 330]
    ) == pytest.approx(
        {
            "n": 4,
            "rmse": 19.364917,
            "mae": 17.5,
            "mape": 10,
            "accuracy": 90,
            "mape_unmasked": math.inf,
            "r2": 0.97,
        }
    )


def test_r2_is_negative_for_biased_forecast_and_null_for_constant_sales(spark):
    assert compute_metrics(spark, [1, 2, 3], [11, 12, 13])["r2"] == pytest.approx(-149)
    assert compute_metrics(spark, [7] * 400, range(400))["r2"] is None


def test_percentage_errors_are_null_when_sales_and_predictions_are_zero(spark):
    result = compute_metrics(spark, [0, 0], [0, 0])
    assert (result["mape"], result["accuracy"], result["mape_unmasked"]) == (
        None,
        None,
        None,
    )


def test_format_measure_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1234567.5,), (2.5,), (-0.3,), (-1500.0,)], "x double")
    assert [row[0] for row in df.select(format_measure(col("x"))).collect()] == [
        "1,234,568",
        "2",
        "0",
        "-1,500",
    ]


def test_forecast_weeks_skip_missing_dates_and_ties_resolve_to_earlier_week(spark):
    daily_sales = [5.0] * 3 + [None] * 10 + [5.0] * 4 + [9.0] * 14 + [20.0]
    scored = make_sales_history(spark, {1: daily_sales}, "double").withColumnRenamed(
        "sales", "predicted"
    )
    weekly = outlook.summarize_weekly_forecast(outlook.aggregate_daily_forecast(scored))
    assert collect_tuples(weekly.select("week", "days", "total_sales")) == [
        (1, 7, 35),
        (2, 7, 63),
        (3, 7, 63),
        (4, 1, 20),
    ]
    assert collect_tuples(outlook.get_peak_weeks(weekly)) == [(2, 3, 63)]
