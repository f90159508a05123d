"""Materialize intermediate tables in the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gaugeline.filesystem import UniqueFolder
from gaugeline.sources.tables import write_table

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def _create_owned_folder(spark: SparkSession, label: str) -> UniqueFolder:
    return UniqueFolder(
        spark, _scratch.get() or f"{shared_root(spark)}/gaugeline", label
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current scratch scope, or a persistent one in the shared folder outside a scope."""
    return _create_owned_folder(spark, label).path


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame and read it back. The files last until the scratch scope, if any, or the application exits.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    folder = _create_owned_folder(df.sparkSession, "table")
    materialized = write_table(df, folder.path, compact)
    if _scratch.get() is None:
        folder.discard_on_exit()
    return materialized


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in this scope on exit. Results must be written elsewhere before then."""
    folder = UniqueFolder(spark, f"{shared_root(spark)}/gaugeline", "scratch")
    token = _scratch.set(folder.path)
    try:
        yield
    finally:
        _scratch.reset(token)
        folder.discard()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small ones can use the cores that large ones leave idle."""
    with_spark_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_spark_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]
