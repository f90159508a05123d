"""Helpers for building tables from tuples and asserting on DataFrame contents."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from gaugeline.schemas import TABLE_SCHEMAS


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples. `schema` is a table name or a DDL schema string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    return _to_tuples(df.toArrow())


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the actual and expected rows are equal as multisets, treating NaN as equal to NaN."""
    actual_counts, expected_counts = (
        Counter(
            tuple("NaN" if field != field else field for field in row) for row in rows
        )
        for rows in (rows_of(df), expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, lacking {missing[:5]}"


def assert_outcomes(report_df: DataFrame, expected) -> None:
    """Assert that a folder or archive report matches `expected`, ignoring bucket names and error messages."""
    assert_rows(report_df.drop("bucket_name", "message"), expected)
