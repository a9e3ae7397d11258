"""Score a stream of store-day requests using stored historical averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tillcast.operators.averages import StoreAverages
from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources.result_tables import append_new, is_result_table, read_result
from tillcast.sources.scratch import cached

PREDICTIONS_SCHEMA = "horizon_id bigint, store_id bigint, trade_date date, predicted double, basis string"


def score_requests(requests_df: DataFrame, averages: StoreAverages) -> DataFrame:
    """Predict 0 for closed days and the store's weekday average otherwise; ``basis`` records the source."""
    is_closed = col("is_open") == 0
    return averages.attach(requests_df).select(
        "horizon_id",
        *STORE_DAY_KEYS,
        when(is_closed, 0.0).otherwise(col("store_weekday_avg")).alias("predicted"),
        when(is_closed, "closed").otherwise(col("weekday_basis")).alias("basis"),
    )


def build_scoring_writer(
    requests_df: DataFrame, averages: StoreAverages, folder: str
) -> DataStreamWriter:
    """Build a stream writer that stores one prediction per ``horizon_id``.

    Each micro-batch appends only ids missing from the predictions table. This deduplicates replayed
    batches and resent requests, however late, without keeping ids in memory. The caller sets the
    trigger and starts the query.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropDuplicates(["horizon_id"])) as deduplicated_df:
            append_new(
                score_requests(deduplicated_df, averages),
                f"{folder}/predictions",
                ["horizon_id"],
            )

    return requests_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).foreachBatch(score_batch)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions committed by the ``build_scoring_writer`` stream; empty if there are none."""
    path = f"{folder}/predictions"
    return (
        read_result(spark, path)
        if is_result_table(spark, path)
        else spark.createDataFrame([], PREDICTIONS_SCHEMA)
    )
