"""Versioned JSON manifests that record which data folders make up a table."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from gaugeline import filesystem


class Manifests:
    """An append-only log of immutable manifests under `<path>/manifests`, with versions starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/manifests"

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:09d}.json"

    def _is_missing(self, version: int) -> bool:
        return not filesystem.exists(self._spark, self._path(version))

    def count(self) -> int:
        """Find the latest version by binary search, as long-running jobs leave too many manifests to list each time."""
        upper_bound = 1
        while not self._is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_missing
        )

    def read(self, version: int) -> dict:
        return json.loads(filesystem.read_text(self._spark, self._path(version)))

    def publish(
        self, version: int, manifest: dict, staging_folder: filesystem.UniqueFolder
    ) -> None:
        """Commit a manifest. Raises `FileExistsError` if another writer has already committed this version."""
        staging_folder.publish_text(json.dumps(manifest, indent=2), self._path(version))
