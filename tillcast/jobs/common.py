"""Shared batch job helpers for loading the three inputs and writing result tables and reports."""

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillcast.operators.cleaning import clean_history
from tillcast.operators.features import align_features
from tillcast.operators.joins import with_scalars
from tillcast.operators.outlook import (
    aggregate_daily_forecast,
    compute_forecast_totals,
    get_peak_weeks,
    summarize_weekly_forecast,
)
from tillcast.operators.partitioning import materialize_by_store
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.csv_files import write_report
from tillcast.sources.inputs import Layout, read_horizon, read_profiles, read_reports
from tillcast.sources.result_tables import overwrite_result
from tillcast.sources.scratch import checkpoint

WEEKLY_MEASURES = ["total_sales", "avg_daily_sales", "min_daily", "max_daily"]


@dataclass(frozen=True)
class Locations:
    """Paths to the three inputs. Each is a Parquet table, or a CSV file or folder with headers."""

    history: str
    horizon: str
    stores: str
    layout: Layout = Layout()


@dataclass(frozen=True)
class ForecastInputs:
    """Validated inputs. History is cleaned, materialized, and limited to sales and columns shared with the horizon."""

    history: DataFrame
    horizon: DataFrame
    profiles: DataFrame
    last_date: dt.date | None

    @classmethod
    def load(
        cls, spark: SparkSession, paths: Locations, with_report_ids: bool = False
    ) -> "ForecastInputs":
        profiles = read_profiles(spark, paths.stores, paths.layout)
        horizon = read_horizon(spark, paths.horizon, paths.layout)
        reports = read_reports(spark, paths.history, paths.layout)
        history = clean_history(reports)
        columns = {
            *align_features(history, horizon).columns,
            *["report_id"] * with_report_ids,
        }
        history = materialize_by_store(
            history.select([name for name in history.columns if name in columns])
        )
        return cls(
            history, horizon, profiles, history.agg(F.max("trade_date")).first()[0]
        )


@dataclass
class Output:
    """A job's output folder and the results read back from it. Rerunning the job overwrites each result.

    ``reports`` holds the small, human-readable CSV files and ``tables`` holds the row-level Parquet results.
    """

    folder: str
    reports: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def report(self, name: str, df: DataFrame, *order_by: str) -> DataFrame:
        self.reports[name] = write_report(df, f"{self.folder}/{name}.csv", *order_by)
        return self.reports[name]

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        self.tables[name] = overwrite_result(df, f"{self.folder}/{name}", partition_by)
        return self.tables[name]


def publish_forecast(
    output: Output, model_name: str, scored_horizon: DataFrame, *extra_cols: str
) -> DataFrame:
    """Write predictions with any ``extra_cols``, plus daily, weekly and total reports. Return the stored predictions."""
    columns = [
        lit(model_name).alias("model_name"),
        "horizon_id",
        *STORE_DAY_KEYS,
        "predicted",
        *extra_cols,
    ]
    predictions = output.table("horizon_predictions", scored_horizon.select(columns))
    daily = checkpoint(aggregate_daily_forecast(predictions))
    weekly = summarize_weekly_forecast(daily)
    output.report(
        "daily_forecast",
        daily.select("trade_date", "predicted_sales", "week"),
        "trade_date",
    )
    output.report("weekly_summary", weekly.select("week", *WEEKLY_MEASURES), "week")
    output.report(
        "outlook", with_scalars(compute_forecast_totals(daily), get_peak_weeks(weekly))
    )
    return predictions
