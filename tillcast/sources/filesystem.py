"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, such as ``hdfs://host/a`` or ``file:/a``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the basename of the lexicographically last glob match, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file. An interrupted write may leave it truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent()}/_draft-{uuid.uuid4().hex}"
    )
    write_bytes(spark, temp_path.toString(), json.dumps(content).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` over ``target`` via a temp file and rename, so an interruption never truncates ``target``."""
    hadoop = spark._jvm.org.apache.hadoop
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, qualify_path(spark, target))
    _, temp_path = _get_fs_and_path(
        spark, f"{target_path.getParent()}/_draft-{uuid.uuid4().hex}"
    )
    hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(temp_path), 65536, True
    )
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    file_context = hadoop.fs.FileContext.getFileContext(
        target_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(temp_path, target_path, options)


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
