"""An exactly-once Parquet sink for micro-batch results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline import filesystem
from gaugeline.sources.tables import file_stream, write_table


class BatchOutputs:
    """An append-only table with a fixed schema plus a `batch_id` column, stored as one folder per batch.

    Appending never reads or rewrites earlier batches. A batch replayed after a restart keeps its original
    output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch_id bigint"
        filesystem.make_folder(spark, path)

    def has(self, batch_id: int) -> bool:
        return filesystem.exists(self._spark, f"{self._path}/{batch_id}")

    def add(self, batch_id: int, df: DataFrame) -> None:
        staging = filesystem.UniqueFolder(self._spark, f"{self._path}-drafts", "batch")
        write_table(
            df.withColumn("batch_id", F.lit(batch_id)).to(
                StructType.fromDDL(self._schema)
            ),
            staging.path,
        )
        if self.has(batch_id):
            staging.discard()
        else:
            staging.publish(f"{self._path}/{batch_id}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is None."""
        path = self._path if batch_id is None else f"{self._path}/{batch_id}"
        return self._spark.read.schema(self._schema).parquet(
            path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        reader = file_stream(self._spark, self._schema, files_per_batch=None)
        return reader.parquet(self._path, recursiveFileLookup=True)
