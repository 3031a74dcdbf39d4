"""Predefined data quality checks and audits over a directory of input tables.

Jobs that write tables use a new scratch warehouse unless one is provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.operators.unions import union_labelled
from stayline.plans.cohort import anchor, read_stays
from stayline.plans.mart import MART_TABLE, build_mart
from stayline.quality.checks import scan_table
from stayline.quality.drift import feature_drift
from stayline.quality.keys import (
    find_duplicate_keys,
    suggest_id_repairs,
    find_patient_key_mismatches,
    find_orphan_rows,
    find_invalid_encounter_types,
)
from stayline.quality.mart_checks import (
    key_tests,
    quality_checks,
    quarantine_implausible,
)
from stayline.quality.plausibility import (
    audit_raw_readings,
    find_timeline_inconsistencies,
)
from stayline.quality.profiles import daily_arrivals, hourly_freshness, profile_columns
from stayline.quality.scenarios import scenario_counts
from stayline.rules import EXTRACT_TIME
from stayline.session import run_concurrently
from stayline.sources.inputs import read_input, read_sources
from stayline.sources.schemas import FEED_NAMES, RECORD_IDS
from stayline.sources.tables import Warehouse
from stayline.sources.updated import read_updated


def mart_key_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the stored mart's keys against the source with later updates applied."""
    keys_table = (warehouse or Warehouse.scratch(spark)).table("mart_keys")
    keys_table.replace(
        read_stays(spark, data_dir).select("encounter_id", "patient_key")
    )
    result = scan_table(
        keys_table, key_tests(read_updated(spark, data_dir, "encounters"))
    )
    return result.report.toDF("test_name", "failures", "passed")


def mart_quality_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
    scan_hours: Sequence[int] = (1, 24, 744),
) -> DataFrame:
    """Publish the mart once, then run its quality checks at each ``scan_hours`` offset.

    Each scan checks against the source with the updates received by that time applied.
    """
    mart = (warehouse or Warehouse.scratch(spark)).table(MART_TABLE)
    mart.replace(build_mart(read_sources(spark, data_dir), built_at))

    def scan_after(hours: int) -> DataFrame:
        scan_time = built_at + timedelta(hours=hours)
        checks = quality_checks(
            read_updated(spark, data_dir, "encounters", received_by=scan_time)
        )
        return scan_table(mart, checks, scan_time).report

    reports = dict(zip(scan_hours, run_concurrently(spark, scan_after, scan_hours)))
    return union_labelled("hours_after_build", reports, "bigint")


def mart_range_quarantine(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Publish the mart without its out-of-range rows and return the quarantined rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantine_table = warehouse.table("mart_quarantine")
    mart = build_mart(read_sources(spark, data_dir), built_at)
    quarantine_implausible(mart, warehouse.table(MART_TABLE), quarantine_table)
    return quarantine_table.read().select(
        "encounter_id",
        "patient_key",
        "avg_heart_rate_final_24h",
        "min_spo2_final_24h",
        "bad_heart_rate",
        "bad_spo2",
    )


def scenario_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the nine mart scenarios the sources cover, with an example of each."""
    return scenario_counts(read_sources(spark, data_dir))


def mart_feature_drift(
    spark: SparkSession, data_dir: str, first_month: date = date(2025, 1, 1)
) -> DataFrame:
    """Measure each feature's monthly distribution drift from the baseline."""
    return feature_drift(build_mart(read_sources(spark, data_dir)), first_month)


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each source table."""
    tables = read_sources(spark, data_dir)._asdict()
    duplicates = {
        name: find_duplicate_keys(df, RECORD_IDS[name]) for name, df in tables.items()
    }
    return union_labelled("source_table", duplicates)


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses and readings that reference a missing encounter."""
    return find_orphan_rows(read_sources(spark, data_dir))


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely match among the existing encounter IDs for each orphaned ID."""
    return suggest_id_repairs(read_sources(spark, data_dir))


def unaccepted_encounter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounter types other than the two accepted values."""
    return find_invalid_encounter_types(read_input(spark, data_dir, "encounters"))


def patient_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses and readings whose patient key differs from their encounter's."""
    return find_patient_key_mismatches(read_sources(spark, data_dir))


def raw_vitals_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays with out-of-range readings and flag violations masked by aggregation."""
    return audit_raw_readings(
        read_stays(spark, data_dir), read_input(spark, data_dir, "vitals")
    )


def encounter_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters whose timestamps conflict with each other, other visits or their readings."""
    encounters = read_input(spark, data_dir, "encounters")
    return find_timeline_inconsistencies(
        encounters, read_input(spark, data_dir, "vitals")
    )


def source_freshness_by_hour(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = EXTRACT_TIME,
    last_check: datetime = datetime(2026, 2, 3),
) -> DataFrame:
    """Check each feed's freshness hourly, since a fresh mart can mask stale feeds."""
    feeds = {feed: read_input(spark, data_dir, feed) for feed in FEED_NAMES.values()}
    return hourly_freshness(feeds, first_check, last_check)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message counts, duplicates and arrival lag per feed and day."""
    event_times = {
        "encounter_updates": anchor(),
        "diagnosis_updates": F.col("diagnosis_date"),
        "vital_updates": F.col("recorded_at"),
    }
    arrivals = {
        feed: daily_arrivals(read_input(spark, data_dir, feed), event_time)
        for feed, event_time in event_times.items()
    }
    return union_labelled("feed", arrivals)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, skew and length of every source column."""
    tables = read_sources(spark, data_dir)._asdict()
    profiles = {name: profile_columns(df) for name, df in tables.items()}
    return union_labelled("source_table", profiles)
