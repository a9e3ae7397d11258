"""Deterministic, size-bounded training samples that are independent of row order and partitioning."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    lit,
    map_from_arrays,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillcast.errors import InputError

MAX_LABELS = 256
MAX_BYTES = 48 * 1024 * 1024


def sample_by_label(
    df: DataFrame, label: Column, value: Column, limit: int
) -> dict[str, list]:
    """Return up to ``limit`` distinct values with the smallest hashes for each label, sorted by label.

    Rows with a null label or value are skipped. Fewer values are sampled if the expected sample
    size would exceed ``MAX_BYTES``. One pass computes per-label statistics and a second filters
    by hash, which avoids shuffling all rows of a label to a single task.
    """
    non_null_df = df.select(
        label.cast("string").alias("label"), value.alias("value")
    ).dropna()
    avg_size = avg(octet_length(col("value").cast("string")) + 1)
    label_stats = (
        non_null_df.groupBy("label")
        .agg(approx_count_distinct("value"), avg_size)
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise InputError(f"more than {MAX_LABELS} distinct labels")
    if not label_stats:
        return {}

    oversample_size = 1.2 * limit + 30
    rates = {
        name: min(oversample_size, MAX_BYTES / len(label_stats) / avg_bytes) / count
        for name, count, avg_bytes in label_stats
    }
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[col("label")]
    sample_hash = shiftrightunsigned(xxhash64("label", "value"), 11) / 2**53
    sampled_df = (
        non_null_df.withColumn("draw", sample_hash)
        .filter(col("draw") < rate)
        .distinct()
    )
    table = sampled_df.limit(int(3 * oversample_size) * len(label_stats)).toArrow()
    table = table.sort_by([("label", "ascending"), ("draw", "ascending")])

    sample = defaultdict(list)
    for name, item in zip(table["label"].to_pylist(), table["value"].to_pylist()):
        sample[name].append(item)
    return {name: items[:limit] for name, items in sample.items()}


def sample_values(df: DataFrame, value: Column, limit: int) -> list:
    """Sample up to ``limit`` distinct non-null values using ``sample_by_label``."""
    return sample_by_label(df, lit(""), value, limit).get("", [])
