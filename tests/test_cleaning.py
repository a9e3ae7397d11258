import datetime as dt
import math

from tests.support import make_sales_history, collect_tuples
from tillcast.operators import cleaning, periods

DAY = dt.date(2020, 3, 2)


def reports(spark, rows):
    return spark.createDataFrame(
        rows, "report_id bigint, store_id bigint, trade_date date, sales double"
    )


def test_keeps_latest_report_and_withdrawal_does_not_restore_earlier_version(spark):
    rows = [
        (2, 1, DAY, 20.0),
        (1, 1, DAY, 10.0),
        (2, 1, DAY, 20.0),
        (3, 2, DAY, 5.0),
        (4, 2, DAY, None),
    ]
    assert collect_tuples(cleaning.clean_history(reports(spark, rows))) == [
        (1, DAY, 2, 20.0)
    ]


def test_keeps_zero_sales_and_drops_missing_or_negative_sales(spark):
    rows = [
        (i, i, DAY, sales) for i, sales in enumerate([0.0, 3.5, None, math.nan, -0.1])
    ]
    assert collect_tuples(
        cleaning.filter_valid_sales(reports(spark, rows)).select("sales")
    ) == [(0.0,), (3.5,)]


def test_last_clean_date_ignores_withdrawn_final_week(spark):
    later_date = DAY + dt.timedelta(days=100)
    rows = [
        (1, 1, DAY, 1.0),
        (2, 1, later_date, 1.0),
        (3, 1, later_date, -1.0),
        (4, None, later_date, 1.0),
    ]
    assert cleaning.get_last_clean_date(reports(spark, rows)) == DAY
    assert cleaning.get_last_clean_date(reports(spark, rows[1:])) is None


def test_holdout_has_43_dates_and_same_cutoff_for_all_stores(spark):
    history = make_sales_history(spark, {1: [1] * 100, 2: [1] * 50})
    last_date = dt.date(2020, 1, 6) + dt.timedelta(days=99)
    counts = (
        periods.with_holdout_split(history, last_date)
        .groupBy("store_id", "split")
        .count()
    )
    assert collect_tuples(counts) == [
        (1, "train", 57),
        (1, "valid", 43),
        (2, "train", 50),
    ]
    assert [
        split_df.count() for split_df in periods.split_train_valid(history, last_date)
    ] == [107, 43]


def test_trailing_period_bounds_are_inclusive(spark):
    history = make_sales_history(spark, {1: [1] * 100})
    assert (
        periods.filter_trailing_period(history, dt.date(2020, 3, 31), weeks=4).count()
        == 29
    )
