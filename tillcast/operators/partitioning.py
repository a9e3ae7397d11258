"""Partitioning and bucketing by store, with a partition count that scales with the data size.

A sales row takes about 20 times more memory in an aggregation than it does on disk, so partitions
that Spark sizes by compressed bytes exceed task memory. These target about a million rows each. All
steps on the same files request the same partitioning, so only the first one triggers a shuffle.
"""

import math
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillcast.settings import STORE_DAY_KEYS
from tillcast.sources import filesystem
from tillcast.sources.scratch import materialize, create_scratch_folder

# On-disk sizes: one sales row, a table small enough for any task, and the target input per task.
ROW_BYTES = 8
SMALL_TABLE_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 8 * 1024 * 1024

_MAX_BUCKETS = 100_000
_MAX_SAMPLED_FILES = 64
_BUCKET_FILE_PATTERN = re.compile(r"/by-store-(\d+)/[^/]+$")


def estimate_partition_count(df: DataFrame, row_count: int | None = None) -> int | None:
    """Estimate a partition count from ``row_count`` if given, else from file sizes; None if ``df`` is small."""
    spark = df.sparkSession
    files = sorted(df.inputFiles()) if row_count is None else []
    if bucket_counts := [
        int(match[1]) for match in map(_BUCKET_FILE_PATTERN.search, files) if match
    ]:
        return max(bucket_counts)
    sizes = [
        filesystem.get_file_size(spark, unquote(uri))
        for uri in files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    estimated_bytes = (
        len(files) * sum(sizes) / len(sizes) if files else ROW_BYTES * (row_count or 0)
    )
    if estimated_bytes <= SMALL_TABLE_BYTES:
        return None
    parallelism = spark.sparkContext.defaultParallelism
    return min(
        parallelism * math.ceil(estimated_bytes / BYTES_PER_TASK / parallelism),
        _MAX_BUCKETS,
    )


def by_store(history: DataFrame) -> DataFrame:
    """Repartition the cleaned history by ``store_id``."""
    num_partitions = estimate_partition_count(history)
    return (
        history.repartition(num_partitions, "store_id")
        if num_partitions
        else history.repartition("store_id")
    )


def materialize_by_store(history: DataFrame) -> DataFrame:
    """Materialize the cleaned history, bucketing it by store if it is large.

    Bucketing avoids shuffling the history in joins, windows and aggregations by store. It requires
    a table in the session catalog, which is dropped as soon as the DataFrame has been created.
    """
    spark = history.sparkSession
    num_buckets = estimate_partition_count(history)
    if not num_buckets:
        return materialize(history)
    table_name = f"tillcast_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark)}/by-store-{num_buckets}"
    writer = (
        history.repartition(num_buckets, "store_id")
        .write.bucketBy(num_buckets, "store_id")
        .sortBy(*STORE_DAY_KEYS)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=filesystem.qualify_path(spark, path)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
