"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def session_builder(app_name: str = "stayline") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration for this library.

    Master, memory and shuffle partitions come from the cluster configuration. These settings do
    not affect results, so any other session works too.
    """
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool to improve cluster utilisation.

    Results keep the order of ``items``. If a call fails, the others still finish before its
    exception is raised. Threads inherit the caller's job group, so cancelling the group also
    cancels their Spark jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, lambda job: job(), jobs)
