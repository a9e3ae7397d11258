"""Pre-modelling jobs: input profiling, exploratory sales analysis and feature table generation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillcast.functions.windows import lag_features, store_window
from tillcast.jobs.common import Locations, Output
from tillcast.operators.cleaning import (
    summarize_audit_counts,
    clean_history,
    filter_valid_sales,
    count_reports,
    has_store_day_key,
    get_last_clean_date,
)
from tillcast.operators.features import build_feature_table, select_features
from tillcast.operators.partitioning import materialize_by_store
from tillcast.operators.patterns import (
    daily_moments,
    daily_series,
    pool_months,
    pool_weekdays,
)
from tillcast.operators.periods import with_holdout_split, build_training_series
from tillcast.operators.profiling import preview, profile_table
from tillcast.operators.stores import get_numeric_attributes, with_store_measures
from tillcast.settings import EXTENDED_LAGS, STORE_DAY_KEYS
from tillcast.sources.inputs import Layout, read_raw, read_profiles, read_reports
from tillcast.sources.scratch import checkpoint, materialize


def run_inspection(spark: SparkSession, paths: Locations, folder: str) -> Output:
    """Profile the three raw inputs and write a short preview of each."""
    output, table_profiles = Output(folder), []
    for name, path, preview_rows in [
        ("store_history", paths.history, 5),
        ("horizon_days", paths.horizon, 5),
        ("store_profiles", paths.stores, 10),
    ]:
        raw_df = read_raw(spark, path)
        output.report(f"{name}_preview", preview(raw_df, preview_rows))
        table_profiles.append(
            profile_table(raw_df).select(lit(name).alias("table_name"), "*")
        )
    output.report(
        "columns",
        reduce(DataFrame.unionByName, table_profiles),
        "table_name",
        "column_position",
    )
    return output


def run_exploration(
    spark: SparkSession, history_path: str, folder: str, options: Layout = Layout()
) -> Output:
    """Clean the history and write the cleaning audit, daily series and seasonal profiles.

    The reports are scanned once. The series and both profiles are derived from a small per-date aggregate.
    """
    store_days = materialize(count_reports(read_reports(spark, history_path, options)))
    output = Output(folder)
    daily_stats = checkpoint(
        daily_moments(filter_valid_sales(store_days.filter(has_store_day_key())))
    )
    daily_sales = with_holdout_split(
        daily_series(daily_stats), daily_stats.agg(F.max("trade_date")).first()[0]
    )

    output.report("cleaning_audit", summarize_audit_counts(store_days), "outcome")
    daily_sales = output.report("daily_sales", daily_sales, "trade_date")
    output.report("training_series", build_training_series(daily_sales), "ds")
    output.report("monthly_profile", pool_months(daily_stats), "month")
    output.report("weekday_profile", pool_weekdays(daily_stats), "dayofweek")
    return output


def run_feature_table(
    spark: SparkSession,
    history_path: str,
    stores_path: str,
    folder: str,
    options: Layout = Layout(),
) -> Output:
    """Write features for every clean store-day, partitioned by split so each split can be read independently."""
    reports = read_reports(spark, history_path, options)
    output = Output(folder)
    profiles = read_profiles(spark, stores_path, options)
    features = build_feature_table(
        clean_history(reports).select(*STORE_DAY_KEYS, "sales"), profiles
    )
    leading_cols = [*STORE_DAY_KEYS, "sales", *get_numeric_attributes(profiles)]
    columns = [*leading_cols, "split", *features.drop(*leading_cols).columns]
    output.table(
        "features",
        with_holdout_split(features, get_last_clean_date(reports)).select(columns),
        partition_by="split",
    )
    return output


def run_training_rows(
    spark: SparkSession,
    history_path: str,
    stores_path: str,
    folder: str,
    options: Layout = Layout(),
) -> Output:
    """Write rows with no nulls in the numeric columns or the ten lags, and report counts before and after filtering."""
    reports = read_reports(spark, history_path, options)
    output = Output(folder)
    numeric_df = clean_history(reports).select(
        *STORE_DAY_KEYS, "sales", *select_features(reports, exclude=["store_id"])
    )
    history = with_holdout_split(
        materialize_by_store(numeric_df), get_last_clean_date(reports)
    )
    lags = lag_features(store_window(), EXTENDED_LAGS)
    features = with_store_measures(
        history.withColumns(lags), read_profiles(spark, stores_path, options)
    )
    feature_cols = [*select_features(features, exclude=["store_id", *lags]), *lags]

    complete_df = output.table(
        "training_rows",
        features.select(*STORE_DAY_KEYS, "split", "sales", *feature_cols).dropna(
            subset=feature_cols
        ),
    )
    counts_before = history.groupBy("split").agg(count("*").alias("rows_before"))
    counts_after = complete_df.groupBy("split").agg(count("*").alias("rows_after"))
    output.report(
        "row_counts",
        counts_before.join(counts_after, "split", "left").fillna(0),
        "split",
    )
    return output
