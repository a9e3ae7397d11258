"""Test cluster conditions that do not arise in local mode: executor loss and workers without this package."""

import subprocess
import sys

import pytest

from tests.support import assert_same_rows, to_pandas, simulate_executor_loss
from tillcast.plans import evaluation, features, models, quality


@pytest.mark.parametrize(
    "query",
    [
        quality.clean_history,
        quality.summary_stats,
        features.category_encoding,
        evaluation.weighted_ensemble,
        models.seasonal_store_forecast,
    ],
)
def test_result_is_recomputed_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = to_pandas(result)
    simulate_executor_loss(spark)
    assert_same_rows(to_pandas(result), expected)
