"""Helpers for corpus tables and corpus-sized intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.session import DEFAULT_SETTINGS, apply_default_settings
from gaugeline.sources.tables import table_path
from gaugeline.workspace import materialize

# Cap the Arrow batch size: 10,000 documents and their derived data would use too much Python worker memory.
CORPUS_SETTINGS = DEFAULT_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}

_LEAN_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_default_settings(spark, CORPUS_SETTINGS)
    return spark.read.parquet(table_path(folder, name))


def task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Enable zstd compression and eager shuffle file cleanup for writes within this context.

    Otherwise Spark keeps shuffle files until garbage collection, so disk usage accumulates across pipeline steps.
    """
    apply_default_settings(spark, CORPUS_SETTINGS)
    previous_settings = {key: spark.conf.get(key) for key in _LEAN_WRITE_SETTINGS}
    for key, value in _LEAN_WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def materialise_table(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    with lean_writes(df.sparkSession):
        return materialize(df)


def with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus and will be joined to texts.

    The hash table is built per partition, which avoids both broadcasting the table and sorting the texts.
    """
    return df.hint("shuffle_hash")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, keeping the lexicographically greatest text. Rows with a null id are dropped.

    Texts are only shuffled if there are duplicate ids.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    keyed = docs.selectExpr(
        "doc_id", "coalesce(text, '') AS text", "struct(*) AS whole"
    )
    return (
        keyed.groupBy("doc_id")
        .agg(F.max_by("whole", "text").alias("whole"))
        .select("whole.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text) after `deduplicate_by_id`, replacing null texts with empty strings.

    Each partition is sorted by id, so a retried task sees the same chunks and emits the same rows.
    """
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    ).sortWithinPartitions("doc_id")


def compute_id_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return sorted, inclusive upper bounds that split the ids into at most `num_ranges` ranges of similar size."""
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = docs.agg(
        F.percentile_approx("doc_id", quantiles, max(1000, 10 * num_ranges))
    ).first()[0]
    return sorted(set(bounds or []))
