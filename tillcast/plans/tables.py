"""Accessors for the six retail input tables and the derived datasets shared by most queries."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.common import Locations
from tillcast.operators.cleaning import clean_history, get_last_clean_date
from tillcast.operators.evaluation import join_actuals
from tillcast.operators.outlook import get_current_forecasts, filter_valid_forecasts
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources import schemas
from tillcast.sources.inputs import read_table


@dataclass(frozen=True)
class InputTables:
    """Input tables stored under one folder, each as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def locations(self) -> Locations:
        return Locations(
            self.path("store_history"),
            self.path("horizon_days"),
            self.path("store_profiles"),
        )

    @property
    def reports(self) -> DataFrame:
        return read_table(
            self.spark, self.path("store_history"), schemas.STORE_HISTORY_SCHEMA
        )

    @property
    def horizon(self) -> DataFrame:
        return read_table(
            self.spark, self.path("horizon_days"), schemas.HORIZON_DAYS_SCHEMA
        )

    @property
    def profiles(self) -> DataFrame:
        return read_table(
            self.spark, self.path("store_profiles"), schemas.STORE_PROFILES_SCHEMA
        )

    @property
    def holidays(self) -> DataFrame:
        return read_table(
            self.spark, self.path("holiday_calendar"), schemas.HOLIDAY_CALENDAR_SCHEMA
        )

    @property
    def issued(self) -> DataFrame:
        return read_table(
            self.spark, self.path("issued_forecasts"), schemas.ISSUED_FORECASTS_SCHEMA
        )

    @property
    def upload_lines(self) -> DataFrame:
        return read_table(
            self.spark, self.path("upload_lines"), schemas.UPLOAD_LINES_SCHEMA
        )

    def history(self, *extra_cols: str) -> DataFrame:
        """Return the cleaned history with store, date, sales and ``extra_cols``."""
        required_cols = dict.fromkeys(
            ["report_id", *STORE_DAY_KEYS, "sales", *extra_cols]
        )
        return clean_history(self.reports.select(*required_cols)).select(
            *STORE_DAY_KEYS, "sales", *extra_cols
        )

    @cached_property
    def last_date(self) -> dt.date | None:
        return get_last_clean_date(self.reports)

    @property
    def forecasts(self) -> DataFrame:
        return filter_valid_forecasts(self.issued)

    @property
    def outlook(self) -> DataFrame:
        return get_current_forecasts(self.issued)

    def pairs(self, *extra_cols: str) -> DataFrame:
        """Join valid forecasts to the cleaned history on store and date, adding sales and ``extra_cols``."""
        return join_actuals(self.forecasts, self.history(*extra_cols))


# Equivalent definitions in DuckDB SQL. The queries in this package build on this WITH clause.
# NaN is detected by string comparison because DuckDB evaluates isnan from Parquet statistics, which omit NaN.
COMMON_CTES_SQL = """
WITH latest AS (
    SELECT * FROM store_history WHERE store_id IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, trade_date ORDER BY report_id DESC) = 1
), history AS (
    SELECT *, (isodow(trade_date) - 1)::INT AS dayofweek, max(trade_date) OVER () - trade_date AS age,
           CASE WHEN max(trade_date) OVER () - trade_date > 42 THEN 'train' ELSE 'valid' END AS split
    FROM latest WHERE sales >= 0
), profiles AS (
    SELECT * REPLACE (if(competition_distance::TEXT = 'nan', NULL, competition_distance) AS competition_distance)
    FROM store_profiles
), forecasts AS (
    SELECT DISTINCT * FROM issued_forecasts WHERE isfinite(predicted)
), outlook AS (
    SELECT *, ((dense_rank() OVER (PARTITION BY model_name ORDER BY trade_date) + 6) // 7)::INT AS week
    FROM forecasts WHERE issued_on = (SELECT max(issued_on) FROM issued_forecasts)
), pairs AS (
    SELECT *, sales - predicted AS e, 100 * abs(sales - predicted) / nullif(sales, 0) AS pct_error
    FROM forecasts JOIN history USING (store_id, trade_date)
)"""
