"""A Parquet table that supports atomic upserts and overwrites by date."""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_date
from pyspark.sql.types import StructType

from tillcast.functions.calendar import is_in_dates
from tillcast.sources import filesystem
from tillcast.sources.result_tables import read_folders, build_manifest
from tillcast.sources.versions import ManifestLog

PERIOD_DAYS = 28
_EPOCH = dt.date(1970, 1, 1)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def replace_by_key(keys: list[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, keys, "left_anti"
    ).unionByName(updates_df)


class UpsertTable:
    """A single-writer Parquet table, partitioned into periods of its ``date`` column.

    An update writes only the affected dates to new folders, then commits a manifest that hides
    those dates in older folders. Until the commit, readers and restarted jobs see the previous
    version. A period is compacted once it has as many folders as days, so a one-day update has an
    amortized write cost of about two days of rows. ``period_days`` is fixed at table creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        date: str = "trade_date",
        period_days: int = PERIOD_DAYS,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.date = date
        self.versions = ManifestLog(spark, root)
        self.period_days = self.versions.latest()[1].get("period_days", period_days)

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally filtered to ``dates``."""
        _, manifest = self.versions.latest()
        periods = self._by_period(dates or ())
        folders = [
            folder
            for folder in manifest.get("folders", [])
            if dates is None or _parse_period(folder) in periods
        ]
        return read_folders(
            self.spark, self.root, self.schema, folders, manifest
        ).filter(is_in_dates(self.date, dates))

    def replace(self, df: DataFrame, dates: Collection[dt.date] | None = None) -> None:
        """Overwrite ``dates``, or the whole table if None, with ``df``, which must contain no other dates."""
        version, manifest = self.versions.latest()
        dates_by_period = self._by_period(dates or ())
        existing_folders = [] if dates is None else manifest.get("folders", [])
        folder_counts = Counter(map(_parse_period, existing_folders))
        periods_to_compact = {
            period
            for period in dates_by_period
            if folder_counts[period] >= self.period_days
        }
        folders_to_compact = [
            folder
            for folder in existing_folders
            if _parse_period(folder) in periods_to_compact
        ]
        compaction_df = read_folders(
            self.spark, self.root, self.schema, folders_to_compact, manifest
        )
        version_folder = self.versions.new_folder(version + 1)
        (
            df.unionByName(compaction_df.filter(~is_in_dates(self.date, dates)))
            .withColumn("period", floor(unix_date(self.date) / self.period_days))
            .hint("rebalance", "period")
            .sortWithinPartitions("period", self.date)
            .write.parquet(f"{self.root}/{version_folder}", partitionBy="period")
        )

        # The manifest's ``days`` lists the dates of partial-period folders; others may span their whole period.
        days, hidden, folders = {}, {}, []
        for folder in set(existing_folders) - set(folders_to_compact):
            folder_days = manifest.get("days", {}).get(folder)
            hidden_days = {
                *manifest.get("hidden", {}).get(folder, []),
                *dates_by_period.get(_parse_period(folder), []),
            }
            hidden_days = sorted(
                hidden_days
                if folder_days is None
                else hidden_days.intersection(folder_days)
            )
            if len(hidden_days) < (
                self.period_days if folder_days is None else len(folder_days)
            ):
                folders.append(folder)
                days[folder], hidden[folder] = folder_days, hidden_days
        for folder in filter(_is_period_partition, self._children(version_folder)):
            folders.append(folder)
            days[folder] = (
                None
                if _parse_period(folder) in periods_to_compact
                else dates_by_period.get(_parse_period(folder))
            )
        metadata = {
            "date": self.date,
            "period_days": self.period_days,
            "days": {
                folder: folder_days
                for folder, folder_days in days.items()
                if folder_days and len(folder_days) < self.period_days
            },
            "hidden": {
                folder: hidden_days
                for folder, hidden_days in hidden.items()
                if hidden_days
            },
        }
        self.versions.publish(
            version + 1, build_manifest(self.schema, folders) | metadata
        )

    def upsert(self, updates_df: DataFrame, merge_fn: MergeFunction) -> list[dt.date]:
        """Overwrite the dates in ``updates_df`` with ``merge_fn(existing_df, updates_df)`` and return those dates."""
        dates = [row[0] for row in updates_df.select(self.date).distinct().collect()]
        if dates:
            self.replace(merge_fn(self.read(dates), updates_df), dates)
        return dates

    def _by_period(self, dates: Iterable[dt.date]) -> dict[int, list[str]]:
        dates_by_period: dict[int, list[str]] = {}
        for date in sorted(set(dates)):
            dates_by_period.setdefault(
                (date - _EPOCH).days // self.period_days, []
            ).append(date.isoformat())
        return dates_by_period

    def _children(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, f"{self.root}/{folder}")
        ]


def _is_period_partition(folder: str) -> bool:
    return "/period=" in folder


def _parse_period(folder: str) -> int:
    return int(folder.partition("/period=")[2])
