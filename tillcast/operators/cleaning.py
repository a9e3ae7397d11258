"""Deduplicate and filter raw sales reports to one valid row per store and date."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    isnan,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillcast.functions.calendar import days_before
from tillcast.operators.ordering import with_position
from tillcast.operators.partitioning import estimate_partition_count
from tillcast.settings import STORE_DAY_KEYS

# A store with more raw reports than this would skew its partition.
SKEWED_STORE_THRESHOLD = 250_000


def has_store_day_key() -> Column:
    """Return a condition that is true when both ``store_id`` and ``trade_date`` are non-null."""
    return col("store_id").isNotNull() & col("trade_date").isNotNull()


def get_latest_reports(reports: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return the report with the highest ``report_id`` for each store-day, even if its sales are invalid.

    Uses an aggregate rather than a ranking window, so duplicates and running totals can be combined
    before the shuffle and unused columns are pruned. In a large table only skewed stores, detected
    in one pass, are pre-aggregated. Other stores have few duplicates and map-side aggregation would
    only overflow the scan task's memory, so they are repartitioned by store first. Pass
    ``row_count`` if the input is not read from files.
    """
    keyed = reports.filter(has_store_day_key())
    num_partitions = estimate_partition_count(reports, row_count)
    if not num_partitions:
        return _deduplicate_reports(keyed)
    skewed_stores = (
        keyed.groupBy("store_id").count().filter(col("count") > SKEWED_STORE_THRESHOLD)
    )
    if skewed_store_ids := [row.store_id for row in skewed_stores.collect()]:
        is_skewed = col("store_id").isin(skewed_store_ids)
        keyed = keyed.filter(~is_skewed).unionByName(
            _deduplicate_reports(keyed.filter(is_skewed))
        )
    return _deduplicate_reports(keyed.repartition(num_partitions, "store_id"))


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    value_cols = [name for name in reports.columns if name not in STORE_DAY_KEYS]
    return reports.groupBy(*STORE_DAY_KEYS).agg(
        *[max_by(name, "report_id").alias(name) for name in value_cols]
    )


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Drop rows with null, NaN or negative sales. Zeros are kept because they represent closed days."""
    return df.filter((col("sales") >= 0) & ~isnan("sales"))


def clean_history(reports: DataFrame) -> DataFrame:
    """Keep each store-day's latest report if its sales are valid, with no fallback to older reports."""
    return filter_valid_sales(get_latest_reports(reports))


def get_last_clean_date(reports: DataFrame) -> dt.date | None:
    """Return the last date in the cleaned history, or None if it is empty.

    The date is almost always in the last reported week, so that week is cleaned first. The full
    table is cleaned only if that week has no valid rows left after deduplication.
    """
    max_date = _get_max_date(filter_valid_sales(reports.filter(has_store_day_key())))
    last_week = reports.filter(col("trade_date") > days_before(max_date, 7))
    return _get_max_date(clean_history(last_week)) or _get_max_date(
        clean_history(reports)
    )


def _get_max_date(df: DataFrame) -> dt.date | None:
    return df.agg(F.max("trade_date")).first()[0]


def add_row_indices(history: DataFrame) -> DataFrame:
    """Add global and per-store zero-based row indices in date order."""
    series_index = (
        row_number().over(Window.partitionBy("store_id").orderBy("trade_date")) - 1
    )
    # Compute the per-store index first, while rows are still partitioned by store from cleaning.
    indexed = history.withColumn("series_position", series_index.cast("bigint"))
    columns = dict.fromkeys([*history.columns, "row_position", "series_position"])
    return with_position(indexed, ["trade_date", "store_id"], "row_position").select(
        *columns
    )


def count_reports(reports: DataFrame) -> DataFrame:
    """Count raw ``rows`` and distinct ``reports`` per store-day, with the latest ``sales``; includes null keys."""
    distinct_reports = reports.groupBy("report_id", *STORE_DAY_KEYS, "sales").count()
    return distinct_reports.groupBy(*STORE_DAY_KEYS).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("reports"),
        max_by("sales", "report_id").alias("sales"),
    )


def audit_cleaning(reports: DataFrame) -> DataFrame:
    """Count raw rows and distinct stores by cleaning outcome: kept, or the reason for removal."""
    return summarize_audit_counts(count_reports(reports))


def summarize_audit_counts(report_counts: DataFrame) -> DataFrame:
    """Build the ``audit_cleaning`` summary from the output of ``count_reports``."""
    sales = col("sales")
    when_missing_key = when(~has_store_day_key(), "no_key")
    latest_outcome = (
        when_missing_key.when(sales.isNull() | isnan(sales), "missing_sales")
        .when(sales < 0, "negative_sales")
        .when(sales == 0, "kept_zero")
        .otherwise("kept")
    )
    outcome_counts = [
        (lit("repeat"), col("rows") - col("reports")),
        (when_missing_key.otherwise("replaced"), col("reports") - 1),
        (latest_outcome, lit(1).cast("bigint")),
    ]
    outcomes = array(
        *[
            struct(outcome.alias("outcome"), count.alias("rows"))
            for outcome, count in outcome_counts
        ]
    )
    return (
        report_counts.select("store_id", inline(outcomes))
        .filter(col("rows") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("row_count"), count_distinct("store_id").alias("stores")
        )
        .withColumn(
            "pct",
            100.0 * col("row_count") / F.sum("row_count").over(Window.partitionBy()),
        )
    )
