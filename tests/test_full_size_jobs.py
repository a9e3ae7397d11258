"""Accuracy tests for the model comparison, deployment, ensemble and interval jobs, with full tree counts and 100 stores."""

import numpy as np
import pandas as pd
import pytest

from tests.support import load_clean_history, to_pandas, rmse, training_mean
from tillcast.plans import models

pytestmark = pytest.mark.full_size


def test_all_model_families_are_accurate_and_best_beats_weekday_means(
    spark, medium_dir
):
    ranked = to_pandas(models.model_family_comparison(spark, medium_dir), "model_rank")
    history = load_clean_history(medium_dir)
    holdout = history.assign(baseline=training_mean(history, "weekday")).query(
        "not training"
    )
    assert ranked.n.tolist() == [len(holdout)] * 5
    assert (ranked.r2 > 0.6).all() and (
        ranked.mape < np.where(ranked.model_name == "seasonal", 25, 20)
    ).all()
    assert ranked.rmse[0] < rmse(holdout.sales, holdout.baseline)
