"""Measure the cost of an operation using Spark task metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    start_stage_id = context.dagScheduler().nextStageId()
    action()
    end_stage_id = context.dagScheduler().nextStageId()
    context.listenerBus().waitUntilEmpty()
    tracked_ids = (
        stage_id
        for stage_id in range(start_stage_id, end_stage_id)
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    )
    return [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows read from files across all its jobs."""
    return sum(stage.inputRecords() for stage in _stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written across all its jobs."""
    return sum(stage.shuffleWriteRecords() for stage in _stages(spark, action))
