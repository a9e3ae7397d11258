"""Streaming jobs that process all available input and return the final persisted state."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.averages import StoreAverages
from tillcast.plans.tables import COMMON_CTES_SQL, InputTables
from tillcast.settings import LAGS, ROLLING_WINDOWS
from tillcast.sources import schemas
from tillcast.sources.result_tables import read_result
from tillcast.sources.scratch import create_scratch_folder
from tillcast.streaming.ledger import LedgerView, ReportLedger
from tillcast.streaming.scoring import read_predictions, build_scoring_writer
from tillcast.streaming.source import run_available_now, read_stream
from tillcast.streaming.views import AreaTotals, MapeAlerts, NextDayFeatures


def _run_report_stream(tables: InputTables, *views: LedgerView) -> ReportLedger:
    ledger = ReportLedger(tables.spark, create_scratch_folder(tables.spark), *views)
    run_available_now(
        ledger.writer(
            read_stream(
                tables.spark, tables.path("store_history"), schemas.STORE_HISTORY_SCHEMA
            )
        )
    )
    return ledger


def _read_view(tables: InputTables, view: LedgerView) -> DataFrame:
    _run_report_stream(tables, view)
    return read_result(tables.spark, view.folder)


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest report per store-day from a stream that includes corrections and duplicates."""
    return _run_report_stream(InputTables(spark, data_dir)).latest.read()


LATEST_REPORTS_SQL = f"""{COMMON_CTES_SQL}
SELECT store_id, trade_date, report_id, sales, customers, sales >= 0 IS TRUE AS usable FROM latest
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales totals per area, updating them for late reports and corrections."""
    tables = InputTables(spark, data_dir)
    return _read_view(tables, AreaTotals(create_scratch_folder(spark), tables.profiles))


AREA_TOTALS_SQL = f"""{COMMON_CTES_SQL}
SELECT coalesce(area_code, 'unknown') AS area_code, trade_date, count(*) AS stores,
       sum(sales)::BIGINT AS total_sales, avg(sales) AS sales_per_store
FROM history LEFT JOIN profiles USING (store_id) GROUP BY 1, 2
"""


def stream_next_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the lag and rolling features for each store's next prediction."""
    return _read_view(
        InputTables(spark, data_dir), NextDayFeatures(create_scratch_folder(spark))
    ).drop("recent")


NEXT_DAY_FEATURES_SQL = f"""{COMMON_CTES_SQL}, stores AS (
    SELECT store_id, max(trade_date) AS last_date, list(sales ORDER BY age) AS newest FROM history GROUP BY store_id
)
SELECT store_id, last_date, {", ".join(f"newest[{k}] AS lag_{k}" for k in LAGS)}, {", ".join(
    f"list_avg(newest[:{w}]) AS rolling_mean_{w}, list_stddev_samp(newest[:{w}]) AS rolling_std_{w}"
    for w in ROLLING_WINDOWS
)}
FROM stores
"""


def stream_mape_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly MAPE per model and store as sales arrive, flagging values above 15%."""
    tables = InputTables(spark, data_dir)
    return _read_view(
        tables, MapeAlerts(create_scratch_folder(spark), tables.forecasts)
    )


MAPE_ALERTS_SQL = f"""{COMMON_CTES_SQL}
SELECT model_name, store_id, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS n,
       avg(pct_error) AS mape, avg(pct_error) > 15 AS alert
FROM pairs WHERE sales <> 0 GROUP BY ALL
"""


def stream_horizon_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of store-day requests using precomputed sales averages."""
    tables = InputTables(spark, data_dir)
    folder = create_scratch_folder(spark)
    requests = read_stream(
        spark, tables.path("horizon_days"), schemas.HORIZON_DAYS_SCHEMA
    )
    run_available_now(
        build_scoring_writer(requests, StoreAverages.fit(tables.history()), folder)
    )
    return read_predictions(spark, folder)


SCORED_REQUESTS_SQL = f"""{COMMON_CTES_SQL}
SELECT horizon_id, store_id, trade_date,
       if(is_open = 0, 0, coalesce(w.mean, s.mean, (SELECT avg(sales) FROM history))) AS predicted,
       CASE WHEN is_open = 0 THEN 'closed' WHEN w.mean IS NOT NULL THEN 'store_weekday'
            WHEN s.mean IS NOT NULL THEN 'store' ELSE 'overall' END AS basis
FROM (SELECT *, isodow(trade_date) - 1 AS dayofweek FROM horizon_days)
LEFT JOIN (SELECT store_id, dayofweek, avg(sales) AS mean FROM history GROUP BY ALL) w USING (store_id, dayofweek)
LEFT JOIN (SELECT store_id, avg(sales) AS mean FROM history GROUP BY ALL) s USING (store_id)
"""
