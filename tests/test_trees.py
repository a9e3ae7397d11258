from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    assert_beats_weekday_means,
    load_clean_history,
    to_pandas,
    rmse,
)
from tillcast.plans import models


@pytest.mark.full_size
@pytest.mark.parametrize(
    "query",
    [models.boosted_early_stopping, models.boosted_leaf_limited, models.random_forest],
)
def test_full_size_models_beat_weekday_means(spark, sample_dir, query):
    assert_beats_weekday_means(to_pandas(query(spark, sample_dir)), sample_dir)


@pytest.mark.full_size
def test_full_size_learning_curve(spark, sample_dir):
    curve = to_pandas(models.boosting_learning_curve(spark, sample_dir), "round_no")
    history = load_clean_history(sample_dir)
    assert curve.train_rmse[0] > curve.train_rmse[29] > curve.train_rmse[299]
    assert curve.valid_rmse.min() < 0.5 * rmse(
        history.sales[~history.training], history.sales[history.training].mean()
    )


@pytest.mark.full_size
def test_full_size_feature_importance(spark, sample_dir):
    ranked_features = to_pandas(
        models.feature_importance(spark, sample_dir), "feature_rank"
    ).feature.tolist()
    features_above_noise = ranked_features[
        : [*ranked_features, "school_holiday"].index("school_holiday")
    ]
    assert len(set(ranked_features)) == 20 and {"is_open", "promo"} <= set(
        features_above_noise
    )
    assert any(
        name.startswith(("lag", "rolling_mean")) for name in features_above_noise
    )


@pytest.mark.full_size
def test_full_size_lag_gap(spark, medium_dir):
    totals = to_pandas(models.lag_gap_backtest(spark, medium_dir)).sum(
        numeric_only=True
    )
    assert totals.zero_filled < totals.true_lags
    assert (totals.true_lags, totals.horizon_safe) == pytest.approx(
        (totals.sales, totals.sales), rel=0.1
    )
