"""General-purpose DataFrame utilities."""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_ARROW_BATCH = 16 << 20

# Number of observations that a task can sort in memory, even with their ID columns.
ROWS_PER_SORT = 500_000

# Fewer rows than this do not justify a separate task, even if a core is idle.
MIN_ROWS_PER_TASK = 10_000


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    A pushed-down filter inlines a copy of every expression it depends on. For parsed documents, that would
    mean parsing each document dozens of times.
    """
    return df.selectExpr("inline(array(struct(*)))")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def task_count(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Return a task count that gives each task at most about `rows_per_task` rows (default: `ROWS_PER_SORT`).

    Adaptive query execution sizes partitions by compressed bytes, a poor proxy for processing time and memory use.
    """
    num_rows = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_cores, 1 + num_rows // MIN_ROWS_PER_TASK),
        -(-num_rows // (rows_per_task or ROWS_PER_SORT)),
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer `keys` so that no group spans batches, yielding (batch, group offsets)."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_changed = np.diff(
            np.column_stack([combined[name] for name in keys]), axis=0
        ).any(axis=1)
        offsets = np.append(0, 1 + np.flatnonzero(key_changed))
        if offsets[-1]:
            yield combined[: offsets[-1]], offsets
        pending = [combined[offsets[-1] :]]
    yield from ((remainder, np.array([0, len(remainder)])) for remainder in pending)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a tuple generator to each partition, emitting Arrow batches limited by byte size rather than row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches):
        rows, size_bytes = [], 0
        for row in transform(_iter_rows(batches)):
            rows.append(row)
            size_bytes += sum(map(sys.getsizeof, row))
            if size_bytes >= BYTES_PER_ARROW_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, size_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)
