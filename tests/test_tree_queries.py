"""Test the built-in tree queries on edge cases, with two trees each. Accuracy is covered by the full-size tests."""

import numpy as np
import pytest

from tests import datasets
from tests.support import load_clean_history, to_pandas
from tillcast.plans import models


def expected_gbt_params(
    num_trees: int,
    max_depth: int,
    learning_rate: float,
    rows: float = 0.8,
    leaf: int = 1,
) -> dict:
    """Return the expected MLlib params. The learning rate is halved because MLlib applies it to twice the residual."""
    sampling_params = {
        "subsamplingRate": rows,
        "featureSubsetStrategy": "0.8",
        "minInstancesPerNode": leaf,
    }
    return {
        "maxIter": num_trees,
        "maxDepth": max_depth,
        "stepSize": learning_rate / 2,
        **sampling_params,
        "maxBins": 32,
        "seed": 42,
    }


BATCH = expected_gbt_params(300, 6, 0.1)
DEEP = expected_gbt_params(500, 7, 0.05)
LEAFY = expected_gbt_params(500, 5, 0.05, rows=1.0, leaf=20)
RANDOM_FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 10,
    "featureSubsetStrategy": "all",
    "maxMemoryInMB": 64,
    "seed": 42,
}


@pytest.fixture
def validation(odd_dir):
    """Return validation rows, marked ``complete`` if they have non-null flags, 28 prior rows and a full profile."""
    history = load_clean_history(odd_dir)
    has_flags = history[["is_open", "promo", "school_holiday"]].notna().all(axis=1)
    is_complete = (
        has_flags
        & (history.groupby("store_id").cumcount() >= 28)
        & history.store_id.isin([1, 4, 8])
    )
    return history.assign(complete=is_complete)[~history.training]


def test_short_history_returns_empty_results_or_zeros(spark, tmp_path):
    reports = [
        datasets.report(days_ago, 1, datasets.day_at_offset(-days_ago), 100 + days_ago)
        for days_ago in range(20)
    ]
    data_dir = datasets.write_tables(tmp_path, store_history=reports)
    early_stopping_df = models.boosted_early_stopping(spark, data_dir)
    assert early_stopping_df.isEmpty() and early_stopping_df.dtypes[-2:] == [
        ("predicted", "double"),
        ("best_round", "int"),
    ]
    assert models.random_forest(spark, data_dir).isEmpty()
    assert (
        to_pandas(models.neural_regression(spark, data_dir)).predicted.tolist()
        == [0] * 20
    )
    assert len(to_pandas(models.boosting_learning_curve(spark, data_dir))) == 300
    assert len(to_pandas(models.feature_importance(spark, data_dir))) == 20
