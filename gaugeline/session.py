"""SparkSession setup and the default configuration that jobs rely on."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Unlike INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in UTC. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("gaugeline")
    if master:
        builder = builder.master(master)
    base_settings = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every column makes building plans several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One load generates more classes than the default codegen cache holds, so a stream would recompile them all
        # for each micro-batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = builder.config(map=base_settings | (settings or {})).getOrCreate()
    apply_default_settings(spark)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: dict[str, str] = DEFAULT_SETTINGS
) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
