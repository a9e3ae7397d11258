"""Test that streaming output is independent of batch boundaries, arrival order, replays and restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import (
    day_at_offset,
    edge_case_reports,
    edge_case_tables,
    report,
    write_table,
)
from tests.support import assert_same_rows, to_pandas, run_sql
from tillcast.operators.averages import StoreAverages
from tillcast.plans import streams
from tillcast.plans.tables import InputTables
from tillcast.sources import schemas
from tillcast.sources.result_tables import read_result
from tillcast.streaming.ledger import ReportLedger
from tillcast.streaming.scoring import read_predictions, build_scoring_writer
from tillcast.streaming.source import run_available_now, read_stream
from tillcast.streaming.views import AreaTotals, MapeAlerts, NextDayFeatures


class FileStreamSource:
    """A landing directory for one table, streamed one file per micro-batch."""

    def __init__(self, spark, folder, table, schema):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *batches):
        for rows in batches:
            write_table(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
                self.table,
                rows,
            )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(
        spark, tmp_path / "inbox", "store_history", schemas.STORE_HISTORY_SCHEMA
    )


def test_streaming_output_matches_batch_after_replays_and_failure(
    spark, odd_dir, inbox, tmp_path, monkeypatch
):
    tables = InputTables(spark, odd_dir)
    rows = edge_case_reports()
    totals = AreaTotals(str(tmp_path / "totals"), tables.profiles)
    features = NextDayFeatures(str(tmp_path / "features"))
    alerts = MapeAlerts(str(tmp_path / "alerts"), tables.forecasts)
    ledger = ReportLedger(spark, str(tmp_path / "ledger"), totals, features, alerts)
    recent_rows = [
        row for row in rows if row[2] is not None and row[2] > day_at_offset(-6)
    ]
    earlier_rows = [row for row in rows if row not in recent_rows]

    inbox.deliver(earlier_rows[::2], recent_rows[::2])
    run_available_now(ledger.writer(inbox.stream))
    inbox.deliver(earlier_rows[1::2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(features, "refresh", lambda *_: 1 / 0)
        run_available_now(ledger.writer(inbox.stream))
    inbox.deliver(earlier_rows[::2], recent_rows[1::2])
    run_available_now(ledger.writer(inbox.stream))

    assert_same_rows(
        to_pandas(ledger.latest.read()), run_sql(streams.LATEST_REPORTS_SQL, odd_dir)
    )
    assert_same_rows(
        to_pandas(read_result(spark, totals.folder)),
        run_sql(streams.AREA_TOTALS_SQL, odd_dir),
    )
    stored_features = read_result(spark, features.folder).drop("recent")
    assert_same_rows(
        to_pandas(stored_features), run_sql(streams.NEXT_DAY_FEATURES_SQL, odd_dir)
    )
    assert_same_rows(
        to_pandas(read_result(spark, alerts.folder)),
        run_sql(streams.MAPE_ALERTS_SQL, odd_dir),
    )
    quarantined_ids = to_pandas(
        read_result(spark, f"{ledger.folder}/quarantine")
    ).report_id
    assert sorted(quarantined_ids) == sorted(
        {row[0] for row in rows if None in row[1:3]}
    )


def test_retractions_shift_lags_and_can_remove_a_store(spark, inbox, tmp_path):
    features = NextDayFeatures(str(tmp_path / "features"))
    ledger = ReportLedger(spark, str(tmp_path / "ledger"), features)

    def ingest_and_get_lags(rows):
        inbox.deliver(rows)
        run_available_now(ledger.writer(inbox.stream))
        return {
            row.store_id: (row.lag_1, row.lag_28)
            for row in read_result(spark, features.folder).collect()
        }

    weekly_reports = [
        report(weeks_ago, 1, day_at_offset(-7 * weeks_ago), weeks_ago)
        for weeks_ago in range(1, 61)
    ]
    assert ingest_and_get_lags(
        [*weekly_reports, report(100, 2, day_at_offset(-7), 5)]
    ) == {1: (1, 28), 2: (5, None)}
    assert ingest_and_get_lags(
        [report(101, 1, day_at_offset(-7), None), report(102, 2, day_at_offset(-7), -1)]
    ) == {1: (2, 29)}
    assert ingest_and_get_lags(
        [
            report(103, 1, day_at_offset(-14), None),
            report(104, 1, day_at_offset(-420), 0),
        ]
    ) == {1: (3, 30)}
    assert ingest_and_get_lags(
        [report(0, 1, day_at_offset(-7), 999), report(105, 1, day_at_offset(0), 77)]
    ) == {1: (77, 29)}


def test_correction_clears_alert_and_new_view_is_backfilled(
    spark, odd_dir, inbox, tmp_path
):
    forecasts = spark.createDataFrame(
        [(1, day_at_offset(0), "m", day_at_offset(-9), 100.0)],
        schemas.to_ddl(schemas.ISSUED_FORECASTS_SCHEMA),
    )
    alerts = MapeAlerts(str(tmp_path / "alerts"), forecasts)
    folder = str(tmp_path / "ledger")
    inbox.deliver(
        [report(1, 1, day_at_offset(0), 50), report(2, 1, day_at_offset(-300), 9)]
    )
    run_available_now(ReportLedger(spark, folder, alerts).writer(inbox.stream))
    assert read_result(spark, alerts.folder).first().alert

    totals = AreaTotals(str(tmp_path / "totals"), InputTables(spark, odd_dir).profiles)
    inbox.deliver([report(3, 1, day_at_offset(0), 95), report(4, 1, dt.date.max, None)])
    run_available_now(ReportLedger(spark, folder, alerts, totals).writer(inbox.stream))
    assert not read_result(spark, alerts.folder).first().alert
    assert sorted(to_pandas(read_result(spark, totals.folder)).total_sales) == [9, 95]


def test_requests_are_scored_exactly_once_across_restarts_and_replays(
    spark, odd_dir, tmp_path
):
    requests = FileStreamSource(
        spark, tmp_path / "inbox", "horizon_days", schemas.HORIZON_DAYS_SCHEMA
    )
    rows = edge_case_tables()["horizon_days"]
    averages = StoreAverages.fit(InputTables(spark, odd_dir).history())
    for batches in ([rows[:50], rows[30:90]], [rows[:50], rows[80:]]):
        requests.deliver(*batches)
        run_available_now(
            build_scoring_writer(requests.stream, averages, str(tmp_path))
        )
    assert_same_rows(
        to_pandas(read_predictions(spark, str(tmp_path))),
        run_sql(streams.SCORED_REQUESTS_SQL, odd_dir),
    )
