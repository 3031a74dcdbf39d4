"""Streaming deduplication and data quality checks for vitals readings.

Duplicates can arrive years after the original. Instead of holding every row ever seen in a state
store, these jobs look for duplicates in the stored table, which is partitioned by time. Reads are
pruned to the partitions and time ranges that each batch covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.times import DAY, HOUR, floor_to_period
from stayline.operators.pruning import BloomFilter, build_time_range_filter
from stayline.publishing.merges import BY_RECORDED_MONTH
from stayline.quality.plausibility import is_implausible_reading
from stayline.sources.schemas import VITALS
from stayline.sources.scratch import materialise
from stayline.sources.tables import BatchId, Partitioning, Table, Warehouse, by_month
from stayline.streaming.runner import run_stream

HOURLY_REPORT_SCHEMA = """
    received_hour timestamp_ntz, readings bigint, missing_heart_rate bigint, missing_spo2 bigint,
    out_of_range bigint, late bigint, passed boolean"""


def _filter_new_rows(
    df: DataFrame, table: Table, key_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return the distinct rows whose key is not in the table. Duplicates must share ``time_col``.

    Existing rows are pruned by time range and a Bloom filter on the batch's keys before the shuffle.
    """
    df = materialise(df.distinct())
    existing_df = table.read(table.partitioning.values_in(df))
    candidates_df = BloomFilter(df, *key_cols)(
        existing_df.filter(build_time_range_filter(df, time_col, time_col, time_col))
    )
    join_condition = F.expr(
        " AND ".join(f"new.{name} <=> old.{name}" for name in key_cols)
    )
    return df.alias("new").join(candidates_df.alias("old"), join_condition, "left_anti")


def deduplicate_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    partitioning: Partitioning = BY_RECORDED_MONTH,
) -> Table:
    """Append each distinct reading exactly once, however often or late it is redelivered.

    Partition with ``by_day`` if a single day's readings fill several files.
    """
    table = warehouse.table("distinct_vitals", partitioning)
    table.create(VITALS)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table.append(
            _filter_new_rows(batch_df, table, VITALS.names, "recorded_at"), batch
        )

    run_stream(readings, warehouse, "vitals_dedup", process_batch, trigger_interval)
    return table


def check_readings(
    messages: DataFrame,
    warehouse: Warehouse,
    late_threshold: timedelta = DAY,
    trigger_interval: timedelta | None = None,
) -> Table:
    """Maintain hourly counts of missing, implausible and late readings in the vitals feed.

    Messages are deduplicated and deletes are ignored. Implausible readings are also written to
    ``vitals_quarantine``.
    """
    processed_table = warehouse.table(
        "checked_vital_updates", by_month("received_month", "received_at")
    )
    processed_table.create(messages.select("update_id", "received_at").schema)
    quarantine_table = warehouse.table("vitals_quarantine")
    quarantine_table.create(messages.schema)
    report_table = warehouse.table("hourly_vitals_quality")
    report_table.create(StructType.fromDDL(HOURLY_REPORT_SCHEMA))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_df = materialise(
            _filter_new_rows(batch_df, processed_table, ["update_id"], "received_at")
        )
        quarantine_table.append(new_df.filter(is_implausible_reading()), batch)

        metric_conditions = {
            "readings": F.lit(True),
            "missing_heart_rate": F.isnull("heart_rate"),
            "missing_spo2": F.isnull("sp_02"),
            "out_of_range": is_implausible_reading(),
            "late": F.col("received_at") > F.col("recorded_at") + late_threshold,
        }
        counts_df = new_df.groupBy(
            floor_to_period("received_at", HOUR).alias("received_hour")
        ).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        existing_df = (
            report_table.read()
            .drop("passed")
            .join(counts_df, "received_hour", "left_semi")
        )
        totals_df = (
            counts_df.unionByName(existing_df)
            .groupBy("received_hour")
            .agg(*(F.sum(name).alias(name) for name in metric_conditions))
        )
        report_df = totals_df.withColumn("passed", F.col("out_of_range") == 0)
        report_table.upsert(report_df, ["received_hour"], batch=batch)
        # Mark messages as processed last, so a retried batch treats the same messages as new.
        processed_table.append(new_df.select("update_id", "received_at"), batch)

    run_stream(
        messages.filter("NOT is_deleted"),
        warehouse,
        "vitals_quality",
        process_batch,
        trigger_interval,
    )
    return report_table
