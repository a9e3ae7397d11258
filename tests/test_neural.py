import numpy as np
import pytest

from tests.support import KEY, assert_beats_weekday_means, to_pandas
from tillcast.plans.models import neural_regression


@pytest.mark.parametrize("data", ["sample_dir", "medium_dir"])
def test_network_beats_weekday_means_on_single_and_multiple_shards(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    assert_beats_weekday_means(to_pandas(neural_regression(spark, data_dir)), data_dir)


def test_validation_sales_do_not_leak_into_predictions(spark, chain_dir, tampered_dir):
    original, tampered = (
        to_pandas(neural_regression(spark, path), *KEY)
        for path in (chain_dir, tampered_dir)
    )
    assert np.allclose(original.predicted, tampered.predicted, atol=1e-4)


def test_edge_case_rows_get_finite_predictions(spark, odd_dir):
    assert np.isfinite(to_pandas(neural_regression(spark, odd_dir)).predicted).all()
