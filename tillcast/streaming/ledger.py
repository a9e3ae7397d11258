"""Maintain the latest report for each store-day from a stream of reports.

Reports can arrive arbitrarily late, so a watermark cannot bound a streaming aggregation's state.
State is stored in a table instead, and each micro-batch upserts only the affected dates. The merge
keeps the highest report id, making it idempotent and independent of arrival order.
"""

import datetime as dt
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillcast.operators.cleaning import has_store_day_key, get_latest_reports
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.result_tables import append_new, is_result_table
from tillcast.sources.scratch import cached
from tillcast.sources.upsert_table import PERIOD_DAYS, UpsertTable

REPORT_COLUMNS = [*STORE_DAY_KEYS, "report_id", "sales", "customers"]
LEDGER_SCHEMA = "store_id bigint, trade_date date, report_id bigint, sales bigint, customers bigint, usable boolean"


class ReportLedger:
    """Stores the ``latest`` table, quarantined reports with missing keys and the checkpoint in one folder.

    Retracted sales remain as tombstones with ``usable`` false, so an older report cannot restore
    them. ``views`` are derived tables, fully built on first use and then refreshed after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *views: "LedgerView",
        period_days: int = PERIOD_DAYS,
    ):
        self.folder = folder
        self.latest = UpsertTable(
            spark, f"{folder}/latest_reports", LEDGER_SCHEMA, period_days=period_days
        )
        self.views = views

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        """Build a stream writer for ``reports``. The caller sets the trigger and starts the query."""
        writer = reports.select(REPORT_COLUMNS).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Every step is idempotent, so an interrupted batch is safe to replay."""
        with cached(batch_df):
            missing_key_df = batch_df.filter(~has_store_day_key())
            if missing_key_df.count():
                append_new(
                    missing_key_df.distinct(),
                    f"{self.folder}/quarantine",
                    ["report_id"],
                )
            dates = self.latest.upsert(
                batch_df.filter(has_store_day_key()), _merge_latest_reports
            )

        for view in self.views:
            if not is_result_table(batch_df.sparkSession, view.folder):
                view.refresh(self, None)
            elif dates:
                view.refresh(self, dates)

    def history(self, dates: list[dt.date] | None = None) -> DataFrame:
        """Return the current cleaned sales history, optionally filtered to ``dates``."""
        return self.latest.read(dates).filter("usable").select(*STORE_DAY_KEYS, "sales")


class LedgerView(Protocol):
    """A materialized view of the ledger, stored in ``folder``."""

    folder: str

    def refresh(self, ledger: ReportLedger, dates: list[dt.date] | None) -> None:
        """Refresh the view for ``dates``, or in full if None. Must be idempotent."""


def _merge_latest_reports(existing_df: DataFrame, reports: DataFrame) -> DataFrame:
    candidates_df = reports.unionByName(existing_df.select(REPORT_COLUMNS))
    latest_df = get_latest_reports(candidates_df, candidates_df.count())
    return latest_df.withColumn("usable", coalesce(col("sales") >= 0, lit(False)))
