"""Test that the exploration job scans its input once and its rolled-up profiles match row-level aggregates."""

import pytest

from tests.support import (
    load_clean_history,
    to_pandas,
    with_row_counter,
    make_sales_history,
    collect_tuples,
)
from tillcast.jobs import exploration
from tillcast.operators import cleaning
from tillcast.plans.tables import InputTables


def test_reports_are_scanned_once_and_profiles_match_pandas(
    spark, sample_dir, tmp_path, monkeypatch
):
    reports, rows_read = with_row_counter(InputTables(spark, sample_dir).reports)
    monkeypatch.setattr(exploration, "read_reports", lambda *_: reports)
    outputs = exploration.run_exploration(spark, "unused", str(tmp_path)).reports
    assert rows_read.value == InputTables(spark, sample_dir).reports.count()

    history = load_clean_history(sample_dir)
    weekday_profile = to_pandas(outputs["weekday_profile"], "dayofweek")[
        ["store_days", "avg_sales", "std_sales"]
    ]
    monthly_profile = to_pandas(outputs["monthly_profile"], "month")[
        ["store_days", "total_sales", "avg_sales"]
    ]
    assert weekday_profile.to_numpy() == pytest.approx(
        history.groupby("weekday").sales.agg(["size", "mean", "std"]).to_numpy()
    )
    assert monthly_profile.to_numpy() == pytest.approx(
        history.groupby("month").sales.agg(["size", "sum", "mean"]).to_numpy()
    )


def test_cleaning_audit_counts_nan_sales_as_missing(spark):
    reports = make_sales_history(spark, {1: [float("nan"), 3.0]}, "double").selectExpr(
        "*", "unix_date(trade_date) AS report_id"
    )
    assert collect_tuples(
        cleaning.audit_cleaning(reports).select("outcome", "row_count")
    ) == [("kept", 1), ("missing_sales", 1)]
