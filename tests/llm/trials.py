"""Run a job in a separate Spark application when it needs settings the shared session lacks."""

from __future__ import annotations

import json
import multiprocessing
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from stayline import session_builder

Job = Callable[[SparkSession], None]


def _run(job: Job, settings: Mapping[str, str]) -> None:
    default_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_builder().config(
        map={**default_conf, **settings}
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("OFF")
        job(spark)


def run_in_subprocess(job: Job, settings: Mapping[str, str]) -> None:
    """Run ``job`` with a new SparkSession in a subprocess."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(_run, job, settings).result()


def largest_shuffle_reads(
    job: Job, settings: Mapping[str, str], folder: Path
) -> Counter[str]:
    """Run ``job`` and return each job group's max shuffle records read per task, from the event log."""
    event_log_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    run_in_subprocess(job, {**settings, **event_log_conf})
    [log_path] = folder.glob("local-*")
    group_by_stage, max_records_read = {}, Counter()
    with log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_group = event["Properties"].get("spark.jobGroup.id")
                group_by_stage[event["Stage Info"]["Stage ID"]] = job_group
            elif "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_records_read |= Counter(
                    {group_by_stage[event["Stage ID"]]: records_read}
                )
    return max_records_read
