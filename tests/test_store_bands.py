"""Test 80% prediction interval coverage on the synthetic chain for per-store models, which ignore promotions."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.datasets import day_at_offset
from tests.support import to_pandas
from tillcast.models.arima import auto_arima_forecast
from tillcast.plans.tables import InputTables

XFAIL_SINGLE_ORIGIN = pytest.mark.xfail(
    strict=True,
    reason="all stores share these six weeks' promotions, and the bands hold under 72% of their sales",
)


@pytest.mark.parametrize("origins", [8, pytest.param(1, marks=XFAIL_SINGLE_ORIGIN)])
@pytest.mark.parametrize("forecast", [auto_arima_forecast])
def test_prediction_intervals_cover_about_80_percent_of_open_days(
    spark, chain, chain_dir, forecast, origins
):
    history = InputTables(spark, chain_dir).history()
    backtest_dfs = [
        history.where(col("trade_date") <= day_at_offset(-42 * fold)).withColumn(
            "store_id", col("store_id") + 100 * fold
        )
        for fold in range(origins)
    ]
    predictions = to_pandas(forecast(reduce(DataFrame.union, backtest_dfs)))
    predictions = (
        predictions.assign(store_id=predictions.store_id % 100)
        .merge(chain.days)
        .query("is_open == 1")
    )
    assert (
        0.72
        < predictions.sales.between(
            predictions.lower_bound, predictions.upper_bound
        ).mean()
        < 0.88
    )
