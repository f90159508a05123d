"""Base class for streaming jobs, with checkpointing and available-now or processing-time triggers."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugeline.session import apply_default_settings
from gaugeline.sources.folder_feed import FolderFeed
from gaugeline.workspace import scratch_scope

# State is never evicted, so it must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Source = DataFrame | FolderFeed

log = logging.getLogger(__name__)


class StreamingJob(ABC):
    """A job over a stream or folder that resumes from its checkpoint when restarted with the same `progress_path`.

    An interrupted batch is replayed, so `process` must be idempotent.
    """

    def __init__(self, spark: SparkSession, progress_path: str):
        self.spark = spark
        self.progress_path = progress_path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `process`. For a stateful aggregation, `process` receives only updated rows."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def drain(self, source: Source) -> None:
        """Process all currently available input, then return."""
        for stage in self._stages(self._opened(source)):
            stage.trigger(availableNow=True).start().awaitTermination()

    def run(
        self, source: Source, poll_interval: timedelta, stop_event: Event | None = None
    ) -> None:
        """Poll for new input every `poll_interval` until `stop_event` is set or a batch fails."""
        stop_event = stop_event or Event()
        interval = f"{poll_interval // timedelta(milliseconds=1)} milliseconds"
        with ExitStack() as stack:
            queries = []
            for stage in self._stages(self._opened(source)):
                queries.append(stage.trigger(processingTime=interval).start())
                stack.callback(queries[-1].stop)
            while not stop_event.wait(poll_interval.total_seconds()):
                for query in queries:
                    if not query.isActive:
                        query.awaitTermination()
                        return
                if isinstance(source, FolderFeed):
                    source.poll(f"{self.progress_path}/feed")

    def _opened(self, source: Source) -> DataFrame:
        apply_default_settings(self.spark)
        apply_default_settings(self.spark, STATE_SETTINGS)
        if isinstance(source, DataFrame):
            return source
        source.poll(f"{self.progress_path}/feed")
        return source.stream(f"{self.progress_path}/feed")

    def _stages(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return a writer for each of the job's queries. A query may consume the output of an earlier one."""
        return [self._stage("checkpoint", self.prepare(stream), self.process)]

    def _stage(
        self, name: str, stream: DataFrame, process: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process(batch, batch_id)
            log.info("%s finished batch %d", type(self).__name__, batch_id)

        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_in_scratch_scope
        )
        return writer.option("checkpointLocation", f"{self.progress_path}/{name}")
