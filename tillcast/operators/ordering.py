"""Global row indices, ranks and exact quantiles without a single-partition sort.

Rows are range-partitioned into sorted blocks, one per shuffle partition. Only the block sizes are
summed in a single task; each block then numbers its rows from its own offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    exists,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillcast.sources.scratch import materialize


def sort_series(df: DataFrame, by_store: bool = False) -> DataFrame:
    """Sort by date then store, or by store then date if ``by_store`` is set."""
    return (
        df.orderBy("store_id", "trade_date")
        if by_store
        else df.orderBy("trade_date", "store_id")
    )


def rank_by(*sort_cols: Column | str, within: Sequence[str] = ()) -> Column:
    """Return one-based row numbers per group. Omit ``within`` only for aggregated data, such as model scores."""
    return row_number().over(Window.partitionBy(*within).orderBy(*sort_cols))


def with_position(df: DataFrame, sort_cols: list[str], output_col: str) -> DataFrame:
    """Add a global zero-based row index; ``sort_cols`` must uniquely identify each row."""
    blocks = _materialize_sorted_blocks(df, sort_cols)
    block_stats = blocks.groupBy("_block").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    block_start = F.sum("size").over(Window.orderBy("_block")) - col("size")
    offsets = block_stats.select("_block", (block_start - col("first")).alias("_shift"))
    return blocks.join(broadcast(offsets), "_block").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def compute_exact_quantiles(
    df: DataFrame, columns: list[str], levels: dict[str, float]
) -> DataFrame:
    """Return linearly interpolated quantiles, with one row per ``column_name`` that has non-missing values.

    Values are counted before the sort, so even a heavily skewed value takes only one row. Spark's
    built-in ``percentile`` would hold every distinct value of a column in one task's memory.
    """
    values = df.select([col(name).cast("double") for name in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    value_counts = values.dropna().groupBy("column_name", "value").count()
    blocks = _materialize_sorted_blocks(value_counts, ["column_name", "value"])

    column_window = Window.partitionBy("column_name")
    ranges = blocks.groupBy("column_name", "_block").agg(F.sum("count").alias("size"))
    ranges = ranges.withColumns(
        {
            "start": F.sum("size").over(column_window.orderBy("_block")) - col("size"),
            "n": F.sum("size").over(column_window),
        }
    )
    positions = {name: (col("n") - 1) * level for name, level in levels.items()}
    target_positions = array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]
    )
    ranges = ranges.filter(
        exists(
            target_positions,
            lambda pos: _contains_position(col("start"), col("size"), pos),
        )
    )

    block_window = Window.partitionBy("column_name", "_block").orderBy("value")
    indexed = blocks.join(broadcast(ranges), ["column_name", "_block"]).withColumn(
        "first", col("start") + F.sum("count").over(block_window) - col("count")
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            when(_contains_position(col("first"), col("count"), position), col("value"))
        )

    def interpolate(position: Column) -> Column:
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    quantiles = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return indexed.groupBy("column_name", "n").agg(*quantiles).drop("n")


def _contains_position(start: Column, size: Column, position: Column) -> Column:
    return (start <= position) & (position < start + size)


def _materialize_sorted_blocks(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Sort rows, then add the partition ID and a row ID that is consecutive within each partition.

    Range bounds are sampled, so the result is materialized to ensure every reader sees the same blocks.
    """
    id_cols = {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(df.orderBy(*sort_cols).withColumns(id_cols))
