"""Features computed over an encounter's full time series of readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.times import hours_between, period_index
from stayline.operators.joins import salted_join
from stayline.operators.scans import (
    following_aggregate,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from stayline.operators.skew import (
    find_hot_keys,
    estimate_num_partitions,
    with_salt_bucket_count,
)
from stayline.plans.totals import (
    features_from_aggregates,
    mergeable_aggregates,
    reading_aggregates,
)
from stayline.plans.vitals import MEASURES, VITALS_STATISTICS
from stayline.rules import DEFAULT_RULES, SPO2_RANGE
from stayline.sources.scratch import materialise

READINGS_PER_TASK = 250_000


def _assign_time_blocks(df: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit each row twice: in its own time block, and in the next at its window expiry time."""
    return (
        df.withColumn("expiring", F.explode(F.lit([False, True])))
        .withColumn(
            "at", F.col("recorded_at") + F.lit(lookback) * F.expr("int(expiring)")
        )
        .withColumn("block", period_index("at", lookback))
        .drop("recorded_at")
    )


def _partial_aggregates_by_encounter(
    readings: DataFrame, lookback: timedelta, num_partitions: int
) -> DataFrame:
    """Compute head and tail aggregates per timestamp with a single shuffle of the raw readings."""
    aggs = mergeable_aggregates()
    measures = MEASURES.values()
    block_window = Window.partitionBy("block_hash", "encounter_id", "block")
    desc_window = block_window.orderBy(F.desc("at"), F.desc("expiring"))
    tail_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    head_window = block_window.orderBy("at")
    head_aggs = {
        f"head_{name}": F.expr(sql).over(head_window) for name, (_, sql) in aggs.items()
    }
    tail_aggs = {
        f"tail_{name}": F.expr(sql).over(tail_window) for name, (_, sql) in aggs.items()
    }
    tail_aggs["tail_readings"] = F.sum(F.col("expiring").cast("int")).over(tail_window)
    return (
        _assign_time_blocks(
            readings.repartition(num_partitions, "encounter_id"), lookback
        )
        .withColumn("block_hash", F.xxhash64("encounter_id", "block"))
        .withColumns({f"own_{name}": F.col(name) for name in measures})
        .withColumns({name: F.expr(f"if(expiring, {name}, NULL)") for name in measures})
        .withColumns(tail_aggs)
        .filter("NOT expiring")
        .withColumns({name: F.col(f"own_{name}") for name in measures})
        .withColumns({**head_aggs, "place": F.row_number().over(head_window)})
        .filter("place = head_readings")
        .select("encounter_id", "at", *head_aggs, *tail_aggs)
    )


def _partial_aggregates_by_block(readings: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute head and tail aggregates per timestamp for encounters too large for one task."""
    points = readings.groupBy("encounter_id", "recorded_at").agg(*reading_aggregates())
    blocks = _assign_time_blocks(readings, lookback).select("encounter_id", "block")
    aggs = {}
    for name, (merge, _) in mergeable_aggregates().items():
        aggs[f"head_{name}"] = cumulative_aggregate(
            merge, F.expr(f"if(expiring, NULL, {name})")
        )
        aggs[f"tail_{name}"] = following_aggregate(
            merge, F.expr(f"if(expiring, {name}, NULL)")
        )
    events = _assign_time_blocks(points, lookback)
    hot_keys = find_hot_keys(blocks, blocks.columns)
    aggregated = with_running_aggregates(
        events, blocks.columns, ["at", "expiring"], hot=hot_keys, **aggs
    )
    return aggregated.filter("NOT expiring").select("encounter_id", "at", *aggs)


def _merge_partial_aggregates() -> dict[str, Column]:
    """Build expressions that merge head and tail aggregates into full-window aggregates."""
    merged_aggs = {}
    for name, (merge, _) in mergeable_aggregates().items():
        head, tail = f"head_{name}", f"tail_{name}"
        merge_sql = {
            F.sum: f"coalesce({head} + {tail}, {head}, {tail})",
            F.min: f"least({head}, {tail})",
            F.max: f"greatest({head}, {tail})",
        }
        merged_aggs[name] = F.expr(merge_sql[merge])
    return merged_aggs


def rolling_statistics(
    vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Compute vitals features over the trailing lookback window at every reading timestamp.

    A sliding window frame would be rescanned for every row, in one task per encounter. Instead,
    time is split into lookback-sized blocks, so every window is the tail of one block plus the
    head of the next. Both are running aggregates within a block. Aggregate rows are much wider
    than raw readings, so they are shuffled only for encounters that are hot keys.
    """
    hot_keys = F.broadcast(materialise(find_hot_keys(vitals, ["encounter_id"])))
    readings = with_salt_bucket_count(
        vitals.select("encounter_id", "recorded_at", *MEASURES.values()), hot_keys
    )
    num_partitions = estimate_num_partitions(
        vitals.sparkSession, vitals.count(), READINGS_PER_TASK
    )
    unskewed_readings, skewed_readings = (
        readings.filter(f"_parts IS {null_check}").drop("_parts")
        for null_check in ("NULL", "NOT NULL")
    )
    return (
        _partial_aggregates_by_encounter(unskewed_readings, lookback, num_partitions)
        .unionByName(_partial_aggregates_by_block(skewed_readings, lookback))
        .withColumns(_merge_partial_aggregates())
        .withColumns(features_from_aggregates())
        .selectExpr("encounter_id", "at AS recorded_at", "readings", *VITALS_STATISTICS)
    )


def low_saturation_runs(vitals: DataFrame, threshold: int = 90) -> DataFrame:
    """Find each encounter's runs of consecutive SpO2 readings below the threshold.

    Null and out-of-range values neither extend nor end a run. Low readings belong to the same
    run exactly when they share a recovery time, so that time is used as the grouping key.
    """
    points = (
        vitals.filter(SPO2_RANGE.contains("sp_02"))
        .groupBy("encounter_id", "recorded_at")
        .agg(F.min("sp_02").alias("spo2"))
    )
    is_low = F.col("spo2") < threshold
    with_recovery_time = with_running_aggregates(
        points,
        ["encounter_id"],
        ["recorded_at"],
        hot=find_hot_keys(vitals, ["encounter_id"]),
        recovered_at=following_aggregate(F.min, F.when(~is_low, F.col("recorded_at"))),
    )
    runs = (
        with_recovery_time.filter(is_low)
        .groupBy("encounter_id", "recovered_at")
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("last_low_at"),
            F.count("*").alias("points"),
            F.min("spo2").alias("lowest_spo2"),
        )
    )
    return runs.selectExpr("* EXCEPT (recovered_at)", "recovered_at")


def coverage(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Compute each completed stay's data point counts, longest gap and gap before discharge."""
    completed_stays = stays.filter("discharge_date > admission_date").select(
        "encounter_id", "admission_date", "discharge_date"
    )
    readings = vitals.filter("heart_rate IS NOT NULL OR sp_02 IS NOT NULL")
    points = (
        salted_join(
            readings.select("encounter_id", "recorded_at"),
            completed_stays,
            ["encounter_id"],
        )
        .filter("recorded_at BETWEEN admission_date AND discharge_date")
        .distinct()
    )
    with_previous_time = with_running_aggregates(
        points,
        ["encounter_id"],
        ["recorded_at"],
        hot=find_hot_keys(readings, ["encounter_id"]),
        previous=before(F.max, F.col("recorded_at")),
    )
    gap = hours_between(F.coalesce("previous", "admission_date"), "recorded_at")
    stay_metrics = with_previous_time.groupBy("encounter_id").agg(
        F.count("*").alias("points"),
        F.count_if(F.col("recorded_at") >= F.col("discharge_date") - lookback).alias(
            "final"
        ),
        F.max(gap).alias("longest_gap"),
        F.max("recorded_at").alias("last_point"),
    )
    last_gap = hours_between(
        F.coalesce("last_point", "admission_date"), "discharge_date"
    )
    return completed_stays.join(stay_metrics, "encounter_id", "left").select(
        "encounter_id",
        F.expr("coalesce(points, 0) AS points"),
        F.expr("coalesce(final, 0) AS final_points"),
        F.greatest("longest_gap", last_gap).alias("longest_gap_hours"),
        hours_between("last_point", "discharge_date").alias("silent_hours"),
    )
