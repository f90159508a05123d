"""Streaming jobs that monitor landing files and queue notifications without modifying the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeline.functions.times import utc_date
from gaugeline.operators import validation
from gaugeline.operators.files import IS_CSV_FILE, get_latest_file_versions
from gaugeline.operators.frames import union_all
from gaugeline.operators.ordering import latest_per_key
from gaugeline.operators.records import parse_records
from gaugeline.operators.sidecars import parse_sidecars
from gaugeline.schemas import FILE_KEY
from gaugeline.sources.queue import POLL_ORDER, notifications
from gaugeline.sources.store import Store
from gaugeline.streaming.job import StreamingJob
from gaugeline.streaming.outputs import BatchOutputs
from gaugeline.workspace import materialize


class LandingValidator(StreamingJob):
    """Maintain a validation result for each observation file in a stream of landing files. The store is only read.

    One query parses each file once, on arrival. A second holds the per-file results in state, with no timeout, to
    pair each CSV with its sidecar, and writes the updated validation results. A redelivered file replaces its own
    earlier result.
    """

    def __init__(self, store: Store, progress_path: str):
        super().__init__(store.spark, progress_path)
        self.store = store
        self._findings = BatchOutputs(
            self.spark,
            f"{progress_path}/findings",
            "batch_dir string, file_name string, csv struct<is_read: boolean, csv_fault: string, row_no: int>, "
            "sidecar struct<sidecar_code: string, catalog_faults: array<string>>",
        )
        result_schema = "batch_dir string, file_name string, is_read boolean, code string, row_no int"
        self._verdicts = BatchOutputs(
            self.spark, f"{progress_path}/verdicts", result_schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = get_latest_file_versions(materialize(batch))
        csv_files = validation.summarise_records(parse_records(files))
        empty_csv_files = files.filter(f"{IS_CSV_FILE} AND file_text = ''")
        sidecars = validation.check_sidecars(
            parse_sidecars(files), self.store.snapshot().catalog
        )
        partial_results = [
            csv_files.selectExpr(
                *FILE_KEY, "struct(true AS is_read, csv_fault, row_no) AS csv"
            ),
            empty_csv_files.selectExpr(*FILE_KEY, "struct(false AS is_read) AS csv"),
            sidecars.selectExpr(
                *FILE_KEY, "struct(sidecar_code, catalog_faults) AS sidecar"
            ),
        ]
        self._findings.add(batch_id, union_all(partial_results))

    def _stages(self, stream: DataFrame) -> list[DataStreamWriter]:
        latest = [
            F.expr(f"max_by({name}, IF({name} IS NULL, -1, batch_id)) AS {name}")
            for name in ("csv", "sidecar")
        ]
        pairs = self._findings.stream().groupBy(*FILE_KEY).agg(*latest)
        results = validation.with_first_error(
            pairs.select(*FILE_KEY, "csv.*", "sidecar.*")
        )
        pairing_stage = self._stage(
            "pairing",
            results,
            lambda updates, batch_id: self._verdicts.add(batch_id, updates),
        )
        return [*super()._stages(stream), pairing_stage]

    def report(self) -> DataFrame:
        """Return the latest (batch_dir, file_name, code, row_no) for each observation file."""
        results = latest_per_key(self._verdicts.read(), FILE_KEY, ["batch_id"])
        return results.filter("is_read").select(*FILE_KEY, "code", "row_no")


_DAY_KEY = ["received_day", "load_mode"]
_COUNTER_KEY = ["object_path", *_DAY_KEY]


class NotificationCounter(StreamingJob):
    """Count archive notifications and redeliveries per day and load mode. Polls may arrive out of order.

    The state holds a count per day and mode, and a count per object along with its earliest notification. If a
    late-arriving poll predates that notification, the object is reassigned to the earlier poll's day.
    """

    def __init__(self, spark: SparkSession, progress_path: str):
        super().__init__(spark, progress_path)
        self._tallies = BatchOutputs(
            spark,
            f"{progress_path}/tallies",
            "object_path string, received_day date, load_mode string, notifications bigint, "
            "first struct<received_day: date, load_mode: string>",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = notifications(stream).withColumn(
            "received_day", utc_date("received_at")
        )
        stacked = events.select(
            F.struct(
                *POLL_ORDER, "message_no", "record_no", F.struct(*_DAY_KEY).alias("day")
            ).alias("notice"),
            F.expr(
                "stack(2, object_path, NULL, NULL, NULL, received_day, load_mode)"
            ).alias(*_COUNTER_KEY),
        )
        return stacked.groupBy(*_COUNTER_KEY).agg(
            F.count("*").alias("notifications"), F.min("notice").day.alias("first")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._tallies.add(batch_id, batch)

    def counts(self) -> DataFrame:
        latest_counts = latest_per_key(self._tallies.read(), _COUNTER_KEY, ["batch_id"])
        return (
            latest_counts.groupBy(
                *(F.col("first")[name].alias(name) for name in _DAY_KEY)
            )
            .agg(
                F.expr(
                    "sum(IF(object_path IS NULL, notifications, 0)) AS notifications"
                ),
                F.count("object_path").alias("first_notices"),
            )
            .withColumn("redeliveries", F.expr("notifications - first_notices"))
        )
