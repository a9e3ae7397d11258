"""Ingest uploaded CSV files into accepted and quarantine tables, or upsert them into stored history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, when

from tillcast.errors import InputError
from tillcast.operators.uploads import parse_uploads, get_latest_changes
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.result_tables import append_new, is_result_table
from tillcast.sources.scratch import materialize
from tillcast.sources.upsert_table import PERIOD_DAYS, UpsertTable

LINE_KEY = ["file_id", "line_no"]

MERGED_HISTORY_SCHEMA = (
    "store_id bigint, trade_date date, sales bigint, previous_sales bigint, "
    "file_id bigint, line_no bigint, outcome string"
)


def ingest_uploads(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Append each data line to the ``accepted`` or the ``quarantine`` table, and return both tables.

    Ingestion is idempotent: lines already stored are skipped, so it is safe to reload a file or retry a run.
    """
    is_valid = col("status") == "ok"
    parsed = materialize(
        parse_uploads(lines).withColumn("line_text", when(~is_valid, col("line_text")))
    )
    accepted = parsed.filter(is_valid).select(*LINE_KEY, *STORE_DAY_KEYS, "sales")
    rejected = parsed.filter(~is_valid).select(
        *LINE_KEY, "file_name", "line_text", col("status").alias("reason")
    )
    return append_new(accepted, f"{folder}/accepted", LINE_KEY), append_new(
        rejected, f"{folder}/quarantine", LINE_KEY
    )


def merge_uploads(
    history: DataFrame, lines: DataFrame, folder: str, period_days: int = PERIOD_DAYS
) -> UpsertTable:
    """Upsert the accepted lines into the table in ``folder``, initializing it from ``history`` if needed.

    Each row is versioned by its source file and line number and is only overwritten by a later
    version, so merges are idempotent and order-independent.
    """
    if {dtype for _, dtype in history.select("store_id", "sales").dtypes} != {"bigint"}:
        raise InputError(
            "uploads hold whole-number stores and sales, so the history must too"
        )
    table = UpsertTable(
        history.sparkSession, folder, MERGED_HISTORY_SCHEMA, period_days=period_days
    )
    if not is_result_table(history.sparkSession, folder):
        sales = col("sales")
        null_bigint = lit(None).cast("bigint")
        table.replace(
            _select_history_columns(history, sales, sales, null_bigint, null_bigint)
        )
    table.upsert(materialize(get_latest_changes(parse_uploads(lines))), _apply_changes)
    return table


def _apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    versioned_sales = struct(*LINE_KEY, "sales")
    joined = existing.join(
        changes.select(*STORE_DAY_KEYS, versioned_sales.alias("change")),
        STORE_DAY_KEYS,
        "full",
    )
    latest = greatest(versioned_sales, col("change"))
    return _select_history_columns(
        joined, latest.sales, col("previous_sales"), latest.file_id, latest.line_no
    )


def _select_history_columns(
    df: DataFrame,
    sales: Column,
    previous_sales: Column,
    file_id: Column,
    line_no: Column,
) -> DataFrame:
    outcome = (
        when(file_id.isNull(), "untouched")
        .when(previous_sales.isNull(), "inserted")
        .when(sales == previous_sales, "confirmed")
        .otherwise("updated")
    )
    return df.select(
        *STORE_DAY_KEYS,
        sales.alias("sales"),
        previous_sales.alias("previous_sales"),
        file_id.alias("file_id"),
        line_no.alias("line_no"),
        outcome.alias("outcome"),
    )
