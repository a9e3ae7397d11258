import datetime as dt
import math

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import (
    KEY,
    assert_same_rows,
    to_pandas,
    make_sales_history,
    collect_tuples,
)
from tillcast.errors import InputError
from tillcast.functions import calendar, windows
from tillcast.operators import features, stores
from tillcast.plans import features as plans


def test_lags_are_row_based_and_partitioned_by_store(spark):
    history = make_sales_history(spark, {1: [10, 20, 0, None, None, None, 40], 2: [7]})
    features_df = history.withColumns(
        windows.past_sales_features(windows.store_window())
    ).orderBy(*KEY)
    assert [
        (row.lag_1, row.rolling_mean_7, row.rolling_std_7)
        for row in features_df.collect()
    ] == [
        (None, None, None),
        (10, 10, None),
        (20, 15, pytest.approx(math.sqrt(50))),
        (0, 10, 10),
        (None, None, None),
    ]


def test_calendar_fields_at_year_and_month_boundaries(spark):
    expected = [
        (dt.date(2014, 12, 29), 0, 363, 1, 4, 0, 0, 0, "Monday", "Dec"),
        (dt.date(2015, 8, 2), 6, 214, 31, 3, 1, 0, 0, "Sunday", "Aug"),
        (dt.date(2016, 1, 1), 4, 1, 53, 1, 0, 1, 0, "Friday", "Jan"),
        (dt.date(2016, 2, 29), 0, 60, 9, 1, 0, 0, 1, "Monday", "Feb"),
    ]
    dates = spark.createDataFrame([row[:1] for row in expected], "trade_date date")
    fields = (
        calendar.calendar_parts()
        | calendar.calendar_flags()
        | calendar.calendar_labels()
    )
    assert (
        collect_tuples(dates.withColumns(fields).drop("year", "month", "day"))
        == expected
    )


def test_horizon_lags_beyond_history_are_zero_filled(spark):
    history = make_sales_history(spark, {1: list(range(1, 41))})
    horizon = make_sales_history(spark, {1: [None] * 40 + [0] * 30, 2: [0]}).drop(
        "sales"
    )
    horizon = horizon.withColumn("horizon_id", xxhash64(*KEY))
    result = to_pandas(features.build_horizon_lag_features(history, horizon), *KEY)
    assert result.lag_1[:2].tolist() == [40, 0]
    assert result.lag_28[[0, 27, 28]].tolist() == [13, 40, 0]
    assert result.zero_filled[[0, 1, 29, 30]].tolist() == [0, 1, 13, 13]


def test_validation_sales_do_not_leak_into_history_averages(
    spark, chain_dir, tampered_dir
):
    original, tampered = (
        to_pandas(plans.horizon_safe_features(spark, path))
        for path in (chain_dir, tampered_dir)
    )
    assert_same_rows(
        *(
            pdf[pdf.split != "horizon"].drop(columns="sales")
            for pdf in (original, tampered)
        )
    )
    assert tampered.store_weekday_avg.sum() > original.store_weekday_avg.sum()


def test_features_are_selected_by_type_and_aligned_with_horizon(spark):
    history = spark.createDataFrame(
        [],
        "Id int, store_id int, trade_date date, sales int, customers int, note string",
    )
    horizon = spark.createDataFrame(
        [], "horizon_id long, store_id long, trade_date date, note string"
    )
    assert features.select_features(history) == ["store_id", "customers"]
    assert features.align_features(history, horizon).columns == [*KEY, "sales", "note"]


def test_null_and_non_finite_values_are_dropped_or_filled(spark):
    df = spark.createDataFrame(
        [(1, 1.5), (None, 2.5), (3, math.nan), (4, math.inf)], "a bigint, b double"
    )
    assert collect_tuples(features.drop_incomplete(df, ["a", "b"])) == [(1, 1.5)]
    filled = features.fill_missing(df, ["a", "b"])
    assert collect_tuples(filled) == [(0, 2.5), (1, 1.5), (3, 0.0), (4, 0.0)]
    assert filled.dtypes == df.dtypes


def test_scaling_only_centers_constant_columns_and_returns_null_without_training_values(
    spark,
):
    schema = "varying double, constant double, unknown double"
    train_df = spark.createDataFrame(
        [(1.0, 0.1, None), (3.0, 0.1, math.nan)] * 49, schema
    )
    df = spark.createDataFrame([(4.0, 2.1, 1.0)], schema)
    scaled = features.standard_scale(
        df, features.fit_scaling(train_df, df.columns)
    ).first()
    assert (scaled.z_varying, scaled.z_constant, scaled.z_unknown) == (
        pytest.approx(2),
        pytest.approx(2),
        None,
    )


def test_profile_column_name_collision_raises_input_error(spark):
    profiles = spark.createDataFrame([(1, 5)], "store_id bigint, Sales int")
    for enrich in (stores.enrich_stores, stores.with_store_measures):
        with pytest.raises(InputError, match="Sales"):
            enrich(make_sales_history(spark, {1: [1]}), profiles)
