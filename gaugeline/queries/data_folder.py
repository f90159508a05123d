"""Helpers for accessing the store and input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.parquet_store import ParquetStore
from gaugeline.sources.store import Snapshot, Store
from gaugeline.sources.tables import read_table, table_path
from gaugeline.workspace import new_folder


def open_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Open the data folder's store, with revisions written to a new scratch folder."""
    return ParquetStore(spark, data_dir, new_folder(spark, "revisions"))


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return ParquetStore(spark, data_dir).snapshot()


def landing_path(data_dir: str) -> str:
    return table_path(data_dir, "landing_files")


def spool_path(data_dir: str) -> str:
    return table_path(data_dir, "spool_archives")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_observations")
