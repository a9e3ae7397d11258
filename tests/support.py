"""Assertion helpers and brute-force reference implementations of the library's core logic."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tests.datasets import TABLES

KEY = ["store_id", "trade_date"]


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to pandas, first asserting there are no NaNs, since pandas cannot distinguish them from nulls."""
    table = df.toArrow()
    assert not any(
        pc.any(pc.is_nan(table[name])).as_py()
        for name, dtype in df.dtypes
        if dtype == "double"
    )
    pdf = table.to_pandas()
    return pdf.sort_values(list(sort_cols)).reset_index(drop=True) if sort_cols else pdf


def collect_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    connection = duckdb.connect()
    optional_tables = (
        ["embeddings"] if os.path.exists(f"{data_dir}/embeddings.parquet") else []
    )
    for table in [*TABLES, *optional_tables]:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).to_arrow_table().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-6
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert list(actual.columns) == list(expected.columns)
    sort_cols = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    left, right = (
        pdf.sort_values(sort_cols).reset_index(drop=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(left, right, rtol=1e-9, atol=tolerance)


def load_clean_history(data_dir: str) -> pd.DataFrame:
    """Load and clean the history in pandas, adding ``weekday``, ``month``, ``age`` in days and a ``training`` flag."""
    history = pd.read_parquet(f"{data_dir}/store_history.parquet").dropna(subset=KEY)
    history = (
        history.sort_values("report_id")
        .drop_duplicates(KEY, keep="last")
        .query("sales >= 0")
    )
    dates = pd.to_datetime(history.trade_date)
    age = (dates.max() - dates).dt.days
    history = history.assign(
        weekday=dates.dt.weekday, month=dates.dt.month, age=age, training=age > 42
    )
    return history.astype({"store_id": "int64"}).sort_values(KEY).reset_index(drop=True)


def training_mean(history: pd.DataFrame, season_col: str) -> pd.Series:
    """Return mean training sales for each row's store and weekday or month, falling back to the store, then global mean."""
    train_sales = history.sales.where(history.training)
    seasonal_mean = train_sales.groupby(
        [history.store_id, history[season_col]]
    ).transform("mean")
    return seasonal_mean.fillna(
        train_sales.groupby(history.store_id).transform("mean")
    ).fillna(train_sales.mean())


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def mape(actual: pd.Series, predicted: pd.Series) -> float:
    return float(100 * ((actual - predicted).abs() / actual)[actual > 0].mean())


def assert_beats_weekday_means(scored: pd.DataFrame, data_dir: str) -> None:
    """Assert that holdout predictions are finite, have a MAPE below 20% and beat store-weekday means on RMSE."""
    history = load_clean_history(data_dir)
    history = history.assign(baseline=training_mean(history, "weekday")).merge(
        scored[[*KEY, "predicted"]], validate="1:1"
    )
    assert len(history) == len(scored) > 0
    assert np.isfinite(history.predicted).all()
    assert mape(history.sales, history.predicted) < 20
    assert rmse(history.sales, history.predicted) < rmse(
        history.sales, history.baseline
    )


def make_sales_history(
    spark,
    sales_by_store: dict[int, list],
    sales_type: str = "bigint",
    start=dt.date(2020, 1, 6),
) -> DataFrame:
    """Build a daily sales history per store from ``start`` (a Monday by default); None skips that date."""
    rows = [
        (store_id, start + dt.timedelta(days=offset), sales)
        for store_id, values in sales_by_store.items()
        for offset, sales in enumerate(values)
        if sales is not None
    ]
    return spark.createDataFrame(
        rows, f"store_id bigint, trade_date date, sales {sales_type}"
    )


def simulate_executor_loss(spark) -> None:
    """Remove all cached blocks and shuffle outputs, as Spark does when their executor is lost."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
