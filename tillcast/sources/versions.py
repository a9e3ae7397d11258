"""Atomic folder updates: stage new data, then commit a manifest that references it."""

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillcast.sources import filesystem


@dataclass(frozen=True)
class ManifestLog:
    """A log of versioned JSON manifests under ``root``. Readers see only data that a manifest references.

    A hint file stores a recent version number to avoid listing all manifests. It is only an
    optimization: readers scan forward from a stale hint and ignore a missing or invalid one.
    """

    spark: SparkSession
    root: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, or ``(0, {})`` if nothing has been committed."""
        version = self._hinted() or self._listed()
        while filesystem.exists(self.spark, self._manifest(version + 1)):
            version += 1
        return version, (
            filesystem.read_json(self.spark, self._manifest(version)) if version else {}
        )

    def new_folder(self, version: int) -> str:
        """Return a unique data path for ``version``, relative to ``root``."""
        return f"data/{version:010d}-{uuid.uuid4().hex}"

    def publish(self, version: int, manifest: dict) -> None:
        """Commit ``manifest`` as ``version``. Fails if another writer has already committed that version."""
        filesystem.write_json_atomic(self.spark, self._manifest(version), manifest)
        filesystem.write_bytes(self.spark, self._hint, str(version).encode())

    def _hinted(self) -> int:
        try:
            hint = filesystem.read_bytes(self.spark, self._hint)
        except Py4JJavaError:
            # The hint file is missing or is being replaced by a writer.
            return 0
        return (
            int(hint)
            if hint.isdigit()
            and filesystem.exists(self.spark, self._manifest(int(hint)))
            else 0
        )

    def _listed(self) -> int:
        filename = filesystem.last_match(self.spark, f"{self.root}/manifests/*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    @property
    def _hint(self) -> str:
        return f"{self.root}/manifests/_recent"

    def _manifest(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"
