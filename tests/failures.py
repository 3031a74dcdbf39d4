"""Fault injection that simulates executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

POLL_SECONDS = 0.005


@contextmanager
def losing_the_executor(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output and cached blocks as each job starts, forcing recomputation.

    Fails unless at least one stage was retried.
    """
    sc, stop_event = spark.sparkContext, Event()
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def inject_failures() -> set[int]:
        seen_job_ids = set()
        while not stop_event.wait(POLL_SECONDS):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for cached_rdd in sc._jsc.getPersistentRDDs().values():
                    cached_rdd.unpersist()
        return seen_job_ids

    with ThreadPoolExecutor(1) as pool:
        job_ids_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    jobs = filter(None, map(tracker.getJobInfo, job_ids_future.result()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId for stage in stages), "No stage was run again"
