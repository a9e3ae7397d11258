"""Test that sketch-based queries stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_from_unix_date, floor, lit

from tests.support import KEY, load_clean_history, to_pandas, collect_tuples
from tillcast.operators.profiling import estimate_active_stores
from tillcast.plans import evaluation, quality


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(values), estimate, rtol=1e-12, atol=0)
    )
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def test_store_quartiles_are_within_rank_error(spark, data_dir):
    reports = pd.read_parquet(f"{data_dir}/store_history.parquet")
    groups = (
        reports.melt("store_id", ["sales", "customers"])
        .dropna()
        .groupby(["store_id", "variable"])
        .value
    )
    result = to_pandas(quality.summary_stats_approx(spark, data_dir))
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        values = groups.get_group((row.store_id, row.column_name))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert_near_rank(values, estimate, quantile, 0.01)


def test_error_quantiles_are_within_rank_error(spark, data_dir):
    scored = (
        pd.read_parquet(f"{data_dir}/issued_forecasts.parquet")
        .drop_duplicates()
        .merge(load_clean_history(data_dir))
    )
    scored = scored[np.isfinite(scored.predicted) & (scored.sales > 0)]
    groups = (100 * (scored.sales - scored.predicted).abs() / scored.sales).groupby(
        scored.model_name
    )
    result = to_pandas(evaluation.error_quantiles_approx(spark, data_dir))
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        errors = groups.get_group(row.model_name)
        assert (row.n, row.max_error) == (len(errors), pytest.approx(errors.max()))
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert_near_rank(errors, estimate, quantile, 0.001)


def test_active_store_counts_are_exact_within_sketch_capacity(spark, data_dir):
    reports = (
        pd.read_parquet(f"{data_dir}/store_history.parquet")
        .dropna(subset=KEY)
        .query("sales > 0")
    )
    expected = [
        (month, len(group), group.store_id.nunique(), len(group.drop_duplicates(KEY)))
        for month, group in reports.groupby(
            reports.trade_date.map(lambda date: date.replace(day=1))
        )
    ]
    assert collect_tuples(quality.active_stores_approx(spark, data_dir)) == expected


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    reports = spark.range(600_000).select(
        floor(col("id") / 6).alias("store_id"),
        date_from_unix_date((col("id") % 6).cast("int")).alias("trade_date"),
        lit(1).alias("sales"),
    )
    original = estimate_active_stores(reports).first()
    with_duplicates = estimate_active_stores(
        reports.union(reports).repartition(5)
    ).first()
    assert (original.stores, original.store_days) == pytest.approx(
        (100_000, 600_000), rel=0.05
    )
    assert (with_duplicates.stores, with_duplicates.store_days) == (
        original.stores,
        original.store_days,
    )
