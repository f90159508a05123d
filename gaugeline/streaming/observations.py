"""Streaming jobs over staged rows, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.deliveries import resolve_staged_keys
from gaugeline.operators.frames import union_all
from gaugeline.operators.merge import Changes
from gaugeline.operators.ordering import latest_per_key
from gaugeline.operators.staging import clean_rows
from gaugeline.schemas import READING_COLUMNS, SERIES_IDS, STAGED_KEY
from gaugeline.sources.store import Store
from gaugeline.streaming.job import StreamingJob
from gaugeline.streaming.outputs import BatchOutputs
from gaugeline.workspace import new_folder

_COLUMNS = [*SERIES_IDS, *READING_COLUMNS, *STAGED_KEY]
_DIGEST = ["digest_low", "digest_high"]

# Join key from a state entry to its full row. Half the digest is enough for a given delivery and row number.
_ROW_ID = [*STAGED_KEY, "digest_low"]


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), *SERIES_IDS, "obs_time") for name in _DIGEST}
    )


class ObservationUpsert(StreamingJob):
    """Upsert staged rows into the store as they arrive.

    For each streamed key, the state holds only a 128-bit digest and the latest delivery ID and row number, so an
    out-of-order delivery cannot overwrite a newer one. Full rows bypass the state store. IDs are resolved in every
    batch, so sites added after the job started are picked up.
    """

    def __init__(self, store: Store, progress_path: str):
        super().__init__(store.spark, progress_path)
        self.store = store

    def prepare(self, stream: DataFrame) -> DataFrame:
        rows = clean_rows(stream).select(*_COLUMNS)
        latest = latest_per_key(
            _with_digest(rows).select(*_DIGEST, *STAGED_KEY), _DIGEST, STAGED_KEY
        ).select(*_ROW_ID)
        return union_all(
            [
                latest.withColumn("is_winner", F.lit(True)),
                rows.withColumn("is_winner", F.lit(False)),
            ]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Write and re-read to update state only once and switch from the stream's session, which has AQE disabled.
        path = new_folder(self.spark, "updates")
        batch.write.parquet(path)
        updates = self.spark.read.schema(batch.schema).parquet(path)
        with self.store.revise() as revision:
            snapshot = revision.before
            rows = resolve_staged_keys(
                _with_digest(updates.filter("NOT is_winner")),
                snapshot.sites,
                snapshot.catalog,
                "digest_low",
            )
            # The join co-locates exact duplicates, so deduplicating needs no extra shuffle.
            latest_rows = rows.join(
                updates.filter("is_winner").select(*_ROW_ID), _ROW_ID, "left_semi"
            ).distinct()
            revision.change_observations(Changes(rows=latest_rows))


def _get_latest_readings(df: DataFrame) -> DataFrame:
    return latest_per_key(df, SERIES_IDS, ["obs_time", *STAGED_KEY])


class LatestReadings(StreamingJob):
    """Maintain the latest reading per series. Corrections to that reading update it; backfills do not."""

    def __init__(self, spark: SparkSession, progress_path: str):
        super().__init__(spark, progress_path)
        id_ddl = ", ".join(f"{name} string" for name in SERIES_IDS)
        schema = f"{id_ddl}, obs_time timestamp, obs_value double, obs_error double, delivery_id bigint, row_no int"
        self._readings = BatchOutputs(spark, f"{progress_path}/readings", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _get_latest_readings(clean_rows(stream).select(*_COLUMNS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._readings.add(batch_id, batch)

    def readings(self) -> DataFrame:
        return _get_latest_readings(self._readings.read().drop("batch_id")).drop(
            "row_no"
        )
