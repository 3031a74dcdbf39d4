"""Entry points for publishing jobs that read from a directory of input tables.

Jobs that write tables use a new scratch warehouse unless one is provided. Rerunning a job against
the same warehouse resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.ingest.archive import restore_landing
from stayline.ingest.loader import load_sources, loaded_sources
from stayline.operators.changes import split_by_arrival
from stayline.plans.cohort import read_stays, select_stays
from stayline.plans.mart import MART_TABLE, build_mart
from stayline.plans.returns import flag_readmissions
from stayline.publishing.delivery import process_delivery
from stayline.publishing.export import export_by_month
from stayline.publishing.history import (
    backfill_snapshots,
    build_encounter_history,
    outcome_changes,
)
from stayline.publishing.merges import (
    BY_RECORDED_MONTH,
    EncountersTable,
    VitalsTable,
    monthly_control_totals,
)
from stayline.publishing.refresh import publish_mart, refresh_mart
from stayline.publishing.upkeep import IncrementalMart
from stayline.rules import DEFAULT_RULES, EXTRACT_TIME, REFRESH_TIME, Rules
from stayline.sources.inputs import read_feeds, read_input, read_sources
from stayline.sources.tables import MAX_ROWS_PER_FILE, BatchId, Warehouse
from stayline.sources.updated import read_updated, read_updated_sources


def readmission_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build and publish the readmission mart: one row per stay with its outcome and features."""
    mart = (warehouse or Warehouse.scratch(spark)).table(MART_TABLE)
    return publish_mart(read_sources(spark, data_dir), mart, built_at, rules).rows


def mart_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
    refreshed_at: datetime = REFRESH_TIME,
) -> DataFrame:
    """Publish the mart if it does not exist, then run a full refresh from the updated sources."""
    mart = (warehouse or Warehouse.scratch(spark)).table(MART_TABLE)
    if not mart.exists():
        publish_mart(read_sources(spark, data_dir), mart, built_at)
    return publish_mart(read_updated_sources(spark, data_dir), mart, refreshed_at).rows


def csv_to_checked_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Ingest the delivered CSV files, then publish and validate the mart."""
    landing = restore_landing(read_input(spark, data_dir, "csv_lines"))
    return process_delivery(
        landing, warehouse or Warehouse.scratch(spark), built_at
    ).mart


def mart_grain_guard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sources, refresh the mart and report deduplicated or quarantined encounter ids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_sources(restore_landing(read_input(spark, data_dir, "csv_lines")), warehouse)
    mart = refresh_mart(loaded_sources(warehouse), warehouse)
    row_counts = mart.rows.groupBy("encounter_id").agg(F.count("*").alias("mart_rows"))
    return mart.repeated_ids.join(row_counts, "encounter_id", "left").fillna(
        {"mart_rows": 0}
    )


def encounter_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (datetime(2026, 1, 11), datetime(2026, 1, 21)),
) -> DataFrame:
    """Merge late discharges, corrections, new visits and deletes into the encounters table."""
    initial = read_input(spark, data_dir, "encounters")
    encounters = EncountersTable(warehouse or Warehouse.scratch(spark), initial)
    for updates in split_by_arrival(
        read_input(spark, data_dir, "encounter_updates"), cutoffs
    ):
        encounters.merge(updates)
    return encounters.table.read()


def vitals_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge late, corrected and deleted readings into the month-partitioned vitals table."""
    initial = read_input(spark, data_dir, "vitals")
    vitals = VitalsTable(warehouse or Warehouse.scratch(spark), initial)
    vitals.merge(read_input(spark, data_dir, "vital_updates"))
    return vitals.table.read()


def vitals_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_appends: int = 3,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    versions_to_keep: int = 1,
) -> DataFrame:
    """Append vitals in batches, compact by month, vacuum old versions and return control totals."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "appended_vitals", BY_RECORDED_MONTH
    )
    vitals = read_input(spark, data_dir, "vitals")
    bucket = F.pmod(F.hash("vital_id"), F.lit(num_appends))
    for batch_number in range(num_appends):
        table.append(
            vitals.filter(bucket == batch_number), BatchId("appends", batch_number)
        )
    table.compact(max_rows_per_file)
    table.retain(versions_to_keep)
    return monthly_control_totals(table.read())


def encounter_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every version of each encounter with its validity period (SCD Type 2)."""
    versions = build_encounter_history(
        read_input(spark, data_dir, "encounters"),
        read_input(spark, data_dir, "encounter_updates"),
    )
    return (warehouse or Warehouse.scratch(spark)).store("encounter_history", versions)


def mart_incremental_update(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (datetime(2026, 1, 16),),
) -> DataFrame:
    """Publish the mart, then apply change feeds in batches, recomputing only affected patients."""
    updater = IncrementalMart(
        warehouse or Warehouse.scratch(spark), read_sources(spark, data_dir)
    )
    updater.catch_up(read_feeds(spark, data_dir), cutoffs)
    return updater.mart.read()


def readmission_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published readmission outcomes that a refresh would change."""
    old = flag_readmissions(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )
    stays = select_stays(read_updated(spark, data_dir, "encounters"))
    new = flag_readmissions(stays, read_updated(spark, data_dir, "diagnoses"))
    return outcome_changes(old, new)


def mart_as_published(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = datetime(2026, 1, 16)
) -> DataFrame:
    """Reproduce the mart as of a past refresh, using only the updates received by then."""
    return build_mart(read_updated_sources(spark, data_dir, refreshed_at), refreshed_at)


def mart_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    days: Sequence[date] = (date(2025, 4, 1), date(2025, 7, 1), date(2025, 10, 1)),
) -> DataFrame:
    """Backfill point-in-time mart snapshots for analysis without look-ahead bias."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return backfill_snapshots(read_sources(spark, data_dir), warehouse, days)


def mart_export_by_month(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Export the mart as CSV partitioned by month and return control totals from the output."""
    output_dir = (warehouse or Warehouse.scratch(spark)).folder("mart_export")
    return export_by_month(
        build_mart(read_sources(spark, data_dir), built_at), output_dir
    )
