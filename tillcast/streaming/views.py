"""Materialized views of the report ledger: area totals, MAPE alerts and next-day features."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    size,
    stddev_samp,
    struct,
    when,
)

from tillcast.functions.calendar import is_in_dates, week_start
from tillcast.functions.metrics import error_metrics
from tillcast.operators.evaluation import join_actuals
from tillcast.operators.features import LOOKBACK_ROWS, get_latest_rows
from tillcast.operators.ordering import rank_by
from tillcast.operators.stores import with_area
from tillcast.settings import ALERT_MAPE, LAGS, ROLLING_WINDOWS
from tillcast.sources.result_tables import read_result, overwrite_result
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.ledger import ReportLedger


@dataclass
class AreaTotals:
    """Store counts and sales per area and date. Affected dates are recomputed, so corrections need no reversal."""

    folder: str
    profiles: DataFrame

    def refresh(self, ledger: ReportLedger, dates: list[dt.date] | None) -> None:
        totals_df = (
            with_area(ledger.history(dates), self.profiles, default="unknown")
            .groupBy("area_code", "trade_date")
            .agg(count("*").alias("stores"), F.sum("sales").alias("total_sales"))
            .withColumn("sales_per_store", col("total_sales") / col("stores"))
        )
        UpsertTable(
            totals_df.sparkSession,
            self.folder,
            totals_df.schema.toDDL(),
            period_days=365,
        ).replace(totals_df, dates)


@dataclass
class MapeAlerts:
    """Each model's MAPE per store and calendar week, with an alert above ``threshold`` percent."""

    folder: str
    forecasts: DataFrame
    threshold: float = ALERT_MAPE

    def refresh(self, ledger: ReportLedger, dates: list[dt.date] | None) -> None:
        week_starts = week_dates = None
        if dates is not None:
            week_starts = {date - dt.timedelta(date.weekday()) for date in dates}
            week_dates = [
                day for monday in week_starts for day in _get_week_dates(monday)
            ]
        alerts_df = (
            join_actuals(
                self.forecasts.filter(is_in_dates("trade_date", week_dates)),
                ledger.history(week_dates),
            )
            .filter(col("sales") != 0)
            .groupBy(
                "model_name", "store_id", week_start("trade_date").alias("week_start")
            )
            .agg(*error_metrics("mape"))
            .withColumn("alert", col("mape") > self.threshold)
        )
        UpsertTable(
            alerts_df.sparkSession, self.folder, alerts_df.schema.toDDL(), "week_start"
        ).replace(alerts_df, week_starts)


@dataclass
class NextDayFeatures:
    """Each store's lag and rolling features for the day after its latest valid sales record.

    Each row stores its lookback window in ``recent``, which batches update incrementally. The full
    ledger is read only to backfill stores whose window is incomplete after a retraction.
    """

    folder: str

    def refresh(self, ledger: ReportLedger, dates: list[dt.date] | None) -> None:
        candidates_df = ledger.history(dates)
        if dates is not None:
            existing_df = read_result(candidates_df.sparkSession, self.folder)
            unchanged_df = existing_df.select("store_id", inline("recent")).filter(
                ~is_in_dates("trade_date", dates)
            )
            candidates_df = candidates_df.unionByName(unchanged_df)
            backfill_stores_df = _find_stores_to_backfill(existing_df, candidates_df)
            if not backfill_stores_df.isEmpty():
                backfill_df = ledger.history().join(
                    backfill_stores_df, "store_id", "left_semi"
                )
                candidates_df = candidates_df.join(
                    backfill_stores_df, "store_id", "left_anti"
                ).unionByName(backfill_df)
        overwrite_result(
            _compute_next_day_features(get_latest_rows(candidates_df, LOOKBACK_ROWS)),
            self.folder,
        )


def _get_week_dates(monday: dt.date) -> list[dt.date]:
    """Return the week's dates, stopping at ``date.max`` so that a misdated report cannot cause an overflow."""
    return [
        monday + dt.timedelta(offset)
        for offset in range(min(7, (dt.date.max - monday).days + 1))
    ]


def _find_stores_to_backfill(
    existing_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return stores whose lookback window was full but now has too few rows on or after its start date."""
    full_window_df = existing_df.filter(size("recent") == LOOKBACK_ROWS)
    return (
        full_window_df.select(
            "store_id", array_min("recent.trade_date").alias("window_start")
        )
        .join(candidates_df, "store_id", "left")
        .groupBy("store_id")
        .agg(count_if(col("trade_date") >= col("window_start")).alias("rows"))
        .filter(col("rows") < LOOKBACK_ROWS)
        .select("store_id")
    )


def _compute_next_day_features(recent_df: DataFrame) -> DataFrame:
    """Aggregate each store's latest rows into one row of lag and rolling features."""
    recency_rank, sales = col("age"), col("sales")
    features = [
        F.max(when(recency_rank == lag, sales)).alias(f"lag_{lag}") for lag in LAGS
    ]
    for window_size in ROLLING_WINDOWS:
        features.append(
            avg(when(recency_rank <= window_size, sales)).alias(
                f"rolling_mean_{window_size}"
            )
        )
        features.append(
            stddev_samp(when(recency_rank <= window_size, sales)).alias(
                f"rolling_std_{window_size}"
            )
        )
    recent_records = collect_list(struct("trade_date", "sales"))
    return (
        recent_df.withColumn("age", rank_by(desc("trade_date"), within=["store_id"]))
        .groupBy("store_id")
        .agg(
            F.max("trade_date").alias("last_date"),
            *features,
            recent_records.alias("recent"),
        )
    )
