"""Streaming jobs that ingest archives, either directly from the spool or in response to queue notifications.

The jobs never delete from a spool. Its owner can pass a `remove` callback, which receives the (bucket_name,
object_key) of archives once they are fully loaded. After a restart it may receive the same archive again.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.archives import OUTCOME_SCHEMA, apply_archives
from gaugeline.plans.worker import plan_poll_batch
from gaugeline.sources import folders
from gaugeline.sources.spool import OBJECT_KEY, Buckets, upload_name
from gaugeline.sources.store import Store
from gaugeline.streaming.job import StreamingJob
from gaugeline.streaming.outputs import BatchOutputs
from gaugeline.workspace import materialize, run_concurrently

Remover = Callable[[DataFrame], None]


class ArchiveIngest(StreamingJob):
    """Ingest a stream of archives, each in its own load mode. Invalid ones are reported without blocking the rest.

    Replaying the most recent batch is idempotent, so the job can safely restart at any time.
    """

    def __init__(self, store: Store, progress_path: str, remove: Remover | None = None):
        super().__init__(store.spark, progress_path)
        self.store = store
        self._remove = remove
        self._outcomes = BatchOutputs(
            self.spark, f"{progress_path}/outcomes", OUTCOME_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Skip the load if some of the batch's archives may have been removed: reloading the rest would undo their writes.
        if not (self._remove and self._outcomes.has(batch_id)):
            with self.store.revise() as revision:
                outcomes = apply_archives(revision, batch)
            self._outcomes.add(batch_id, outcomes)
        if self._remove:
            self._remove(
                self._outcomes.read(batch_id).filter("code = 'ok'").select(*OBJECT_KEY)
            )

    def outcomes(self) -> DataFrame:
        """Return one row per processed archive."""
        return self._outcomes.read().drop("batch_id")

    def retired(self) -> DataFrame:
        """Return the keys of fully loaded archives."""
        return self.outcomes().filter("code = 'ok'").select("object_key")


class QueueWorker(StreamingJob):
    """Consume a stream of queue polls, and load the archive each one references from `spool`.

    Each batch commits its changes to the store, then retires its archives, and finally acknowledges its messages.
    Without `remove`, an archive is retired by writing an empty marker file, which is looked up by name on redelivery.
    In either case, no batch reads the outputs of earlier batches.
    """

    def __init__(
        self,
        store: Store,
        spool: str | Buckets,
        progress_path: str,
        remove: Remover | None = None,
    ):
        super().__init__(store.spark, progress_path)
        self.store = store
        self.spool = spool
        self._remove = remove
        self._markers = f"{progress_path}/retired"
        self._outcomes = BatchOutputs(
            self.spark,
            f"{progress_path}/outcomes",
            "poll_id bigint, received_at timestamp, outcome string, bucket_name string, object_key string, "
            "uploaded_at timestamp, receipt_handle string, acknowledged boolean, "
            "code string, failed_file string, message string",
        )
        self._receipts = BatchOutputs(
            self.spark,
            f"{progress_path}/receipts",
            "poll_id bigint, receipt_handle string",
        )

    def _unmarked(self, archives: DataFrame) -> DataFrame:
        hashed = archives.withColumn("file_name", F.sha2(upload_name(), 256))
        markers = materialize(
            folders.find_files(
                folders.with_folder_columns(self._markers, hashed.select("file_name"))
            )
        )
        return hashed.join(markers, "file_name", "left_anti").drop("file_name")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._outcomes.has(batch_id):
            exclude_retired = None if self._remove else self._unmarked
            poll_batch = plan_poll_batch(
                batch, self.spool, self.store.snapshot().catalog, exclude_retired
            )

            def load_archives() -> None:
                if not poll_batch.fetched.isEmpty():
                    with self.store.revise() as revision:
                        poll_batch.plan().apply(revision)

            outcomes, _ = run_concurrently(
                self.spark, lambda: materialize(poll_batch.outcomes()), load_archives
            )
            self._outcomes.add(batch_id, outcomes)
        outcomes = self._outcomes.read(batch_id)
        loaded = outcomes.filter("outcome = 'loaded'")
        if self._remove:
            self._remove(loaded.select(*OBJECT_KEY))
        else:
            markers = loaded.select(F.sha2(upload_name(), 256), F.lit(0), F.lit(""))
            folders.write_files(
                markers.toDF("file_name", "piece_no", "content"),
                self._markers,
                exist_ok=True,
            )
        self._receipts.add(batch_id, outcomes.filter("acknowledged"))

    def outcomes(self) -> DataFrame:
        """Return one row per processed poll. Failed polls include the error's `code`, `failed_file` and `message`."""
        return self._outcomes.read().drop("batch_id")

    def retired(self) -> DataFrame:
        """Return the (bucket_name, object_key) of fully loaded archives."""
        return self.outcomes().filter("outcome = 'loaded'").select(*OBJECT_KEY)

    def acknowledgements(self) -> DataFrame:
        """Return the receipt handles of messages that can be deleted from the queue."""
        return self._receipts.read().drop("batch_id")
