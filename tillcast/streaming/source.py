"""Read Parquet files as a stream and run streaming queries over the available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillcast.sources import filesystem, schemas


def read_stream(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or single file as a stream with an explicit schema."""
    if filesystem.is_file(spark, path):
        # Spark streams from folders and glob patterns only, so build a glob that matches just this file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the writer's checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
