"""Vitals features updated incrementally from the readings stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.times import period_index
from stayline.operators.pruning import BloomFilter, build_time_range_filter
from stayline.plans.totals import (
    features_from_aggregates,
    mergeable_aggregates,
    reading_aggregates,
)
from stayline.plans.vitals import final_readings, vitals_statistics
from stayline.rules import DEFAULT_RULES
from stayline.sources.scratch import materialise
from stayline.sources.tables import BatchId, Table, Warehouse
from stayline.streaming.runner import run_stream

READING_COLUMNS = ["encounter_id", "recorded_at", "heart_rate", "sp_02"]
SESSION_SCHEMA = """
    encounter_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    readings bigint, max_heart_rate bigint, min_spo2 bigint"""


def maintain_sliding_statistics(
    readings: DataFrame,
    warehouse: Warehouse,
    window_duration: timedelta = DEFAULT_RULES.lookback,
    slide_duration: timedelta = timedelta(hours=6),
    trigger_interval: timedelta | None = None,
) -> Table:
    """Maintain sliding-window statistics per encounter, including late-arriving readings.

    The table stores each window's exact aggregates alongside its features, and is the job's only
    state. Each batch merges its aggregates into the affected windows and upserts only those.
    """
    window = F.window(
        "recorded_at",
        *(f"{d.total_seconds()} seconds" for d in (window_duration, slide_duration)),
    )
    key_cols = ["encounter_id", "window_start"]
    merge_exprs = [
        merge_fn(name).alias(name)
        for name, (merge_fn, _) in mergeable_aggregates().items()
    ]

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        windowed_df = df.select("*", window).withColumn(
            "window_start", F.col("window.start")
        )
        return windowed_df.groupBy(*key_cols).agg(*reading_aggregates())

    table = warehouse.table("sliding_vitals")
    table.create(
        aggregate_by_window(readings).withColumns(features_from_aggregates()).schema
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        agg_df = materialise(aggregate_by_window(batch_df))
        time_filter = build_time_range_filter(
            agg_df, "window_start", "window_start", "window_start"
        )
        existing_df = (
            table.read(narrow=BloomFilter(agg_df, *key_cols))
            .filter(time_filter)
            .select(*agg_df.columns)
        )
        merged_df = agg_df.unionByName(existing_df).groupBy(*key_cols).agg(*merge_exprs)
        table.upsert(
            merged_df.withColumns(features_from_aggregates()), key_cols, batch=batch
        )

    run_stream(
        readings.select(*READING_COLUMNS),
        warehouse,
        "sliding_vitals",
        process_batch,
        trigger_interval,
    )
    return table


def maintain_final_statistics(
    readings: DataFrame,
    stays: DataFrame,
    warehouse: Warehouse,
    lookback: timedelta = DEFAULT_RULES.lookback,
    trigger_interval: timedelta | None = None,
) -> Table:
    """Maintain the mart's vitals features, advancing the lookback window for open stays.

    Windows only move forward, so a reading outside its window is never needed again. The job keeps
    only in-window readings as state and recomputes only the stays in each batch.
    """

    def compute_features(df: DataFrame) -> DataFrame:
        per_stay = df.groupBy("encounter_id", "end_of_encounter")
        return per_stay.agg(*vitals_statistics("_final_24h"))

    state_table = warehouse.table("final_window_readings")
    state_table.create(
        readings.select(*READING_COLUMNS).schema.add(
            "end_of_encounter", "timestamp_ntz"
        )
    )
    features_table = warehouse.table("final_vitals")
    features_table.create(compute_features(state_table.read()).schema)
    stays = materialise(stays.select("encounter_id", "discharge_date"))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        encounter_filter = BloomFilter(batch_df, "encounter_id")
        candidates_df = batch_df.unionByName(
            state_table.read(narrow=encounter_filter).select(*READING_COLUMNS)
        )
        in_window_df = materialise(
            final_readings(encounter_filter(stays), candidates_df, lookback)
        )
        features_table.upsert(
            compute_features(in_window_df), ["encounter_id"], batch=batch
        )
        # Update the state last, so a retried batch sees the same stored readings.
        state_table.upsert(
            in_window_df.drop("end_is_discharge"), ["encounter_id"], batch=batch
        )

    run_stream(
        readings.select(*READING_COLUMNS),
        warehouse,
        "final_vitals",
        process_batch,
        trigger_interval,
    )
    return features_table


def _merge_sessions(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each encounter's partial sessions that are at most ``gap`` apart."""
    window = Window.partitionBy("encounter_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", F.col("session_start") > max_prior_end + gap
        )
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy("encounter_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
            F.max("max_heart_rate").alias("max_heart_rate"),
            F.min("min_spo2").alias("min_spo2"),
        )
        .drop("session_no")
    )


def maintain_sessions(
    readings: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = timedelta(hours=8),
    trigger_interval: timedelta | None = None,
) -> Table:
    """Maintain monitoring sessions per encounter, splitting on inactivity longer than ``gap``.

    Readings in the same ``gap``-sized time bucket always share a session and are pre-aggregated.
    This limits each encounter to one partial session and one stored session per bucket, regardless
    of how many readings it has.
    """
    table = warehouse.table("monitoring_sessions")
    table.create(StructType.fromDDL(SESSION_SCHEMA))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        partial_sessions_df = materialise(
            batch_df.groupBy(
                "encounter_id", period_index("recorded_at", gap).alias("period")
            )
            .agg(
                F.min("recorded_at").alias("session_start"),
                F.max("recorded_at").alias("session_end"),
                F.count("*").alias("readings"),
                F.max("heart_rate").alias("max_heart_rate"),
                F.min("sp_02").alias("min_spo2"),
            )
            .drop("period")
        )
        existing_df = table.read(
            narrow=BloomFilter(partial_sessions_df, "encounter_id")
        )
        merged_df = _merge_sessions(partial_sessions_df.unionByName(existing_df), gap)
        table.upsert(merged_df, ["encounter_id"], batch=batch)

    run_stream(
        readings.select(*READING_COLUMNS),
        warehouse,
        "monitoring_sessions",
        process_batch,
        trigger_interval,
    )
    return table
