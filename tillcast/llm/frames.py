"""Column expressions and DataFrame steps that the corpus operators share."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    replace,
    split,
    transform,
)

from tillcast.llm.arrays import iter_text_slices
from tillcast.operators.joins import lookup_join

BATCH_BYTES = 8 * 1024 * 1024
# The text that a worker takes on at once; its arrays are some thirty times as large.
SLICE_BYTES = 2 * 1024 * 1024
BROADCAST_BYTES = 16 * 1024 * 1024
# By default glibc returns every large array to the system, and each batch pays again to fault its pages in.
ALLOCATOR_ENV = {
    "MALLOC_MMAP_MAX_": "0",
    "MALLOC_TRIM_THRESHOLD_": str(2**28),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    spaced = null_to_empty(text)
    for space in "\t\n\v\f\r":
        spaced = replace(spaced, lit(space), lit(" "))
    return array_remove(split(spaced, " "), "")


def temp_column_name() -> str:
    """A name for a working column that no input column has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing those of the same name."""
    name = temp_column_name()
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    name: str,
    how: str = "left",
    sparse: bool = False,
) -> DataFrame:
    """Add as column ``name`` the ``value`` that ``lookup`` has for each row's ``key``.

    ``lookup`` has the columns ``key`` and ``value`` and one row per key. It is broadcast only if it
    measures small; otherwise hot keys are split off, and with ``sparse`` so are most rows without a
    match, which spares their texts the shuffle. Nulls inside a struct key match each other.
    """
    joint = temp_column_name()
    lookup = lookup.select(col("key").alias(joint), col("value").alias(name))
    return lookup_join(
        df.withColumn(joint, key), lookup, [joint], how, BROADCAST_BYTES, sparse
    ).drop(joint)


def configure_workers(spark: SparkSession) -> None:
    """Keep batches of long texts small, and let Python workers reuse one batch's memory for the next.

    This changes the session, but only in settings that its owner has left open.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)
    for name, value in ALLOCATOR_ENV.items():
        spark.sparkContext.environment.setdefault(name, value)


def map_texts(
    docs: DataFrame,
    text: str,
    function: Callable[[pa.Array], pa.StructArray],
    fields: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``fields`` that ``function`` computes from runs of whole texts, with null as empty.

    Only the text goes to Python, about ``max_bytes`` at most at a time, and nothing is shuffled.
    """
    configure_workers(docs.sparkSession)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(part) for part in iter_text_slices(texts, max_bytes)]
        )

    apply.__name__ = function.__name__
    # Spark would otherwise compute the function a second time for a filter on its result.
    return with_struct_fields(docs, arrow_udf(apply, fields).asNondeterministic()(text))
