"""Helpers for measuring shuffle and memory use from task metrics, plus synthetic test data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of every stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every column by writing to the noop sink, which discards the output."""
    df.write.format("noop").mode("overwrite").save()


def readings(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic readings, ten per encounter at five-hour intervals."""
    return spark.range(num_rows).selectExpr(
        "string(id) AS vital_id",
        "string(id div 10) AS encounter_id",
        "'P' AS patient_key",
        "TIMESTAMP_NTZ '2023-03-01' + id % 10 * INTERVAL 5 HOURS AS recorded_at",
        "60 + id % 41 AS heart_rate",
        "90 + id % 11 AS sp_02",
    )


def to_update_messages(vitals: DataFrame, first_update_id: int = 0) -> DataFrame:
    """Convert each row generated by ``readings`` to an update message."""
    return vitals.selectExpr(
        f"{first_update_id} + bigint(vital_id) AS update_id",
        "recorded_at AS received_at",
        "false AS is_deleted",
        "*",
    )
