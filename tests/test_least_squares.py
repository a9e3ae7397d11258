"""Test that distributed least squares and the models built on it match NumPy on the same data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    KEY,
    assert_same_rows,
    load_clean_history,
    to_pandas,
    training_mean,
)
from tillcast.plans import evaluation, models


def numpy_fitted_values(
    features: pd.DataFrame, sales: pd.Series, train_mask: pd.Series, standardize: bool
) -> pd.Series:
    centered = features - features[train_mask].mean()
    if standardize:
        centered /= features[train_mask].std(ddof=0).replace(0, 1)
    mean = sales[train_mask].mean()
    return (
        mean
        + centered
        @ np.linalg.lstsq(centered[train_mask], sales[train_mask] - mean, rcond=1e-9)[0]
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_linear_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    history = load_clean_history(data_dir)
    features = history[["is_open", "promo", "school_holiday"]].fillna(0)
    features["sin"], features["cos"] = np.sin(np.pi * history.month / 6), np.cos(
        np.pi * history.month / 6
    )
    features["weekday"], features["month"] = training_mean(
        history, "weekday"
    ), training_mean(history, "month")
    history["predicted"] = numpy_fitted_values(
        features, history.sales, history.training, standardize=True
    )
    result = to_pandas(models.linear_regression(spark, data_dir).drop("sales"))
    assert_same_rows(
        result, history.loc[~history.training, [*KEY, "predicted"]], tolerance=0.01
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_stacked_ensemble(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecasts = pd.read_parquet(
        f"{data_dir}/issued_forecasts.parquet"
    ).drop_duplicates()
    features = forecasts[np.isfinite(forecasts.predicted)].pivot(
        index=KEY, columns="model_name", values="predicted"
    )
    features = features.apply(lambda column: column.fillna(features.mean(axis=1)))
    sales = load_clean_history(data_dir).set_index(KEY).sales.reindex(features.index)
    expected = pd.DataFrame(
        {
            "sales": sales,
            "stacked": numpy_fitted_values(features, sales, sales.notna(), False),
        }
    )
    assert_same_rows(
        to_pandas(evaluation.stacked_ensemble(spark, data_dir)),
        expected.reset_index(),
        tolerance=0.01,
    )


def test_predictions_are_null_without_training_data(spark, no_history_dir):
    stacked = to_pandas(evaluation.stacked_ensemble(spark, no_history_dir)).stacked
    assert len(stacked) > 0 and stacked.isna().all()
