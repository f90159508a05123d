"""Read and write Parquet tables. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gaugeline.schemas import TABLE_SCHEMAS
from gaugeline.session import apply_default_settings


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table using the schema registered for `name`."""
    apply_default_settings(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(folder, name), name)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    apply_default_settings(spark)
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # By default Spark ignores files a week older than the latest one, but late deliveries must always be processed.
    return spark.readStream.schema(schema).options(
        maxFileAge="36500d", **rate_limit_options
    )


def stream_with_schema(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the schema registered for `name`."""
    return file_stream(spark, TABLE_SCHEMAS[name], files_per_batch).parquet(path)


def table_writer(table: DataFrame, compact: bool = False) -> DataFrameWriter:
    """Create a writer. `compact` enables zstd, which is slightly slower but worthwhile for long texts and readings."""
    apply_default_settings(table.sparkSession)
    # By default Parquet checks the page size only every 100 rows, but a single row can hold an entire archive.
    writer = table.write.option("parquet.page.size.row.check.min", 1)
    return writer.option("compression", "zstd") if compact else writer


def write_table(table: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write a table to a path that does not exist yet, and read it back."""
    table_writer(table, compact).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
