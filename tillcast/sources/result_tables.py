"""Parquet result tables with atomic overwrite and append.

An interrupted write leaves the table unchanged. Nothing is ever deleted: expiring the folders of
earlier versions is left to the storage retention policy.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillcast.sources import filesystem
from tillcast.sources.versions import ManifestLog


def is_result_table(spark: SparkSession, root: str) -> bool:
    """Return whether a table has been published under ``root``."""
    return ManifestLog(spark, root).latest()[0] > 0


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a table written by overwrite, append or upsert."""
    version, manifest = ManifestLog(spark, root).latest()
    if version == 0:
        raise FileNotFoundError(f"no table has been published in {root}")
    return read_folders(
        spark,
        root,
        StructType.fromJson(manifest["schema"]),
        manifest["folders"],
        manifest,
    )


def read_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    folders: list[str],
    manifest: dict,
) -> DataFrame:
    """Read the given table folders, excluding dates superseded by later folders."""
    df = spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in folders])
    superseded = [
        (folder.split("/")[1], day)
        for folder in folders
        for day in manifest.get("hidden", {}).get(folder, [])
    ]
    if superseded:
        version_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1)"
        )
        dates_sql = ", ".join({f"DATE '{day}'" for _, day in superseded})
        version_dates_sql = ", ".join(f"'{name}/{day}'" for name, day in superseded)
        date_col = manifest["date"]
        df = df.filter(
            f"{date_col} NOT IN ({dates_sql}) OR concat_ws('/', {version_expr}, {date_col}) NOT IN ({version_dates_sql})"
        )
    return df.select(schema.names)


def build_manifest(schema: StructType, folders: Iterable[str]) -> dict:
    """Build a table version's manifest from its schema and data folders, relative to the table root."""
    return {"schema": schema.jsonValue(), "folders": sorted(folders)}


def overwrite_result(
    df: DataFrame, root: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table with ``df`` and read it back."""
    manifest_log = ManifestLog(df.sparkSession, root)
    return _commit_version(
        manifest_log, manifest_log.latest()[0] + 1, df, [], partition_by
    )


def append_new(
    df: DataFrame, root: str, keys: list[str], max_folders: int = 256
) -> DataFrame:
    """Append rows whose key is not already in the table, and return the full table.

    Existing rows are filtered to the incoming range of the first key, so monotonically increasing IDs
    let Spark skip older files. Once the table has ``max_folders`` folders, it is compacted into one.
    """
    manifest_log = ManifestLog(df.sparkSession, root)
    version, manifest = manifest_log.latest()
    if version == 0:
        return _commit_version(manifest_log, 1, df, [])
    existing_df = read_result(manifest_log.spark, root)
    min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
    new_df = df.join(
        existing_df.filter(col(keys[0]).between(min_key, max_key)), keys, "left_anti"
    ).select(df.columns)
    if len(manifest["folders"]) >= max_folders:
        return _commit_version(
            manifest_log, version + 1, new_df.unionByName(existing_df), []
        )
    return _commit_version(manifest_log, version + 1, new_df, manifest["folders"])


def list_superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """List unreferenced folders from earlier versions that a retention policy can expire."""
    latest_version, manifest = ManifestLog(spark, root).latest()
    if "folders" not in manifest:
        raise FileNotFoundError(f"no table has been published in {root}")
    active_folders, paths = set(manifest["folders"]), []
    active_parents = {folder.rpartition("/")[0] for folder in active_folders}
    for name in filesystem.list_names(spark, f"{root}/data"):
        version_folder = f"data/{name}"
        if version_folder in active_parents:
            paths += [
                f"{version_folder}/{entry}"
                for entry in filesystem.list_names(spark, f"{root}/{version_folder}")
                if "=" in entry
            ]
        elif int(name.partition("-")[0]) < latest_version:
            paths.append(version_folder)
    return [f"{root}/{path}" for path in paths if path not in active_folders]


def _commit_version(
    manifest_log: ManifestLog,
    version: int,
    df: DataFrame,
    retained_folders: list[str],
    partition_by: str | None = None,
) -> DataFrame:
    folder = manifest_log.new_folder(version)
    df.write.parquet(
        f"{manifest_log.root}/{folder}", partitionBy=partition_by, compression="zstd"
    )
    manifest_log.publish(
        version, build_manifest(df.schema, [*retained_folders, folder])
    )
    return read_result(manifest_log.spark, manifest_log.root)
