"""Streaming job entry points that replay a directory of input tables and return the stored result.

Each job runs in a new temporary warehouse unless one is provided. Rerunning a job with the same
warehouse resumes from its checkpoint.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stayline.ingest.archive import restore_landing
from stayline.plans.cohort import read_stays
from stayline.plans.vitals import VITALS_STATISTICS
from stayline.rules import REFRESH_TIME
from stayline.session import run_concurrently
from stayline.sources.files import Folder
from stayline.sources.inputs import Sources, read_input, read_sources
from stayline.sources.schemas import FEED_NAMES
from stayline.sources.tables import Warehouse
from stayline.sources.versions import VersionLog
from stayline.streaming import intake, live_stays, live_vitals
from stayline.streaming.csv_files import ingest_files
from stayline.streaming.runner import REPLAY_BATCHES, replay_input


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the delivered CSV files, ingesting each one atomically and exactly once."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replay_log = VersionLog(spark, warehouse.folder("csv_lines_replay"))
    if replay_log.latest() is None:
        lines = read_input(spark, data_dir, "csv_lines")
        replay_log.publish(None, landing=restore_landing(lines))
    landing_dir = replay_log.current()["landing"]
    num_files = len(Folder(spark, landing_dir).names())
    return ingest_files(
        landing_dir, warehouse, files_per_batch=math.ceil(num_files / REPLAY_BATCHES)
    )


def stream_vitals_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the monitor stream so that re-sent readings do not bias means and variances."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = replay_input(data_dir, "vitals", warehouse)
    return intake.deduplicate_readings(readings, warehouse).read()


def stream_vitals_quality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count missing, implausible and late readings per arrival hour; quarantine invalid ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    updates = replay_input(data_dir, "vital_updates", warehouse)
    return intake.check_readings(updates, warehouse).read()


def stream_sliding_vitals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain per-encounter vitals statistics over 24-hour windows that slide every six hours."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = replay_input(data_dir, "vitals", warehouse)
    window_stats = live_vitals.maintain_sliding_statistics(readings, warehouse).read()
    return window_stats.select(
        "encounter_id", "window_start", "readings", *VITALS_STATISTICS
    )


def stream_final_24h_vitals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the mart's vitals features as readings arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = replay_input(data_dir, "vitals", warehouse)
    stays = read_stays(spark, data_dir)
    return live_vitals.maintain_final_statistics(readings, stays, warehouse).read()


def stream_monitoring_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    gap: timedelta = timedelta(hours=8),
) -> DataFrame:
    """Sessionize each encounter's incoming readings into periods of continuous monitoring."""
    warehouse = warehouse or Warehouse.scratch(spark)
    readings = replay_input(data_dir, "vitals", warehouse)
    return live_vitals.maintain_sessions(readings, warehouse, gap).read()


def stream_readmission_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit one alert for each incoming encounter identified as a 30-day readmission."""
    warehouse = warehouse or Warehouse.scratch(spark)
    encounters = replay_input(data_dir, "encounters", warehouse)
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return live_stays.raise_alerts(encounters, diagnoses, warehouse).read()


def stream_follow_up_watchlist(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Maintain a watchlist of discharged stays still in their 30-day window with no readmission."""
    warehouse = warehouse or Warehouse.scratch(spark)
    encounters = read_input(spark, data_dir, "encounters")
    updates = replay_input(data_dir, "encounter_updates", warehouse)
    return live_stays.maintain_watchlist(encounters, updates, warehouse, now).read()


def stream_mart_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Continuously upsert into the mart from the update feeds, replacing the hourly rebuild."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feeds = run_concurrently(
        spark,
        lambda feed_name: replay_input(data_dir, feed_name, warehouse),
        FEED_NAMES.values(),
    )
    initial_snapshot = read_sources(spark, data_dir)
    return live_stays.maintain_mart(initial_snapshot, Sources(*feeds), warehouse).read()
