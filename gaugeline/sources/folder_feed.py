"""Stream the files in a folder, including empty, hidden and modified files.

Spark's file source skips empty and hidden files, and never reprocesses a file. This module lists the folder as a
batch job would and diffs the result against the previous listing. New and changed paths are written to a small
table that the stream reads, so the cost of a poll depends on the folder's current contents, not its history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline import filesystem
from gaugeline.sources import folders
from gaugeline.sources.manifests import Manifests
from gaugeline.sources.tables import file_stream, write_table


class FolderFeed:
    """A streaming source that reads the files returned by `list_files` and applies `transform` to their contents.

    A file is emitted again when its size or modification time changes. Listing state is checkpointed under the
    consuming job's `checkpoint_path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        list_files: Callable[[], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._list_now = list_files
        self._shape = transform
        self._own_listings: dict[str, filesystem.UniqueFolder] = {}

    def _new_files(self, checkpoint_path: str, manifest: dict) -> DataFrame:
        reader = self._spark.read.schema(folders.LISTING_SCHEMA)
        listing = reader.parquet(f"{checkpoint_path}/{manifest['listing']}")
        if manifest["previous"] is None:
            return listing
        return listing.join(
            reader.parquet(f"{checkpoint_path}/{manifest['previous']}"),
            listing.columns,
            "left_anti",
        )

    def _announce(self, checkpoint_path: str, version: int, manifest: dict) -> None:
        """Publish a poll's new files to the stream. Idempotent, so it is safe to retry after an interruption."""
        destination = f"{checkpoint_path}/new/{version}"
        if not filesystem.exists(self._spark, destination):
            temp_folder = filesystem.UniqueFolder(self._spark, checkpoint_path, "draft")
            write_table(self._new_files(checkpoint_path, manifest), temp_folder.path)
            temp_folder.publish(destination)

    def poll(self, checkpoint_path: str) -> None:
        """Poll once for new or changed files."""
        manifests = Manifests(self._spark, checkpoint_path)
        version = manifests.count()
        last_manifest = manifests.read(version) if version else {"listing": None}
        if version:
            self._announce(checkpoint_path, version, last_manifest)
        listing_folder = filesystem.UniqueFolder(
            self._spark, checkpoint_path, "listing"
        )
        write_table(self._list_now(), listing_folder.path)
        manifest = {
            "listing": listing_folder.name,
            "previous": last_manifest["listing"],
        }
        if self._new_files(checkpoint_path, manifest).isEmpty():
            listing_folder.discard()
            return
        manifests.publish(version + 1, manifest, listing_folder)
        self._announce(checkpoint_path, version + 1, manifest)
        self._own_listings[listing_folder.name] = listing_folder
        if manifest["previous"] in self._own_listings:
            self._own_listings.pop(manifest["previous"]).discard()

    def stream(self, checkpoint_path: str) -> DataFrame:
        """Return a stream of the files found by polling. A file deleted before it is read has empty content."""
        filesystem.make_folder(self._spark, f"{checkpoint_path}/new")
        reader = file_stream(self._spark, folders.LISTING_SCHEMA, files_per_batch=None)
        paths = reader.parquet(f"{checkpoint_path}/new", recursiveFileLookup=True)
        return self._shape(
            folders.open_files(
                paths, self._spark.sparkContext.defaultParallelism, missing_ok=True
            )
        )
