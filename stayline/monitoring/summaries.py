"""Table-level summaries of the readings, computed in a single scan with minimal shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import truncate_to_month
from stayline.operators.percentiles import rank_histogram
from stayline.sources.scratch import materialise

# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14


def monthly_quantiles(
    vitals: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute quantiles of both raw measures per month and overall (with a null month).

    The measures are low-cardinality integers, so a histogram is smaller and faster to build than
    a sketch, and the results are exact.
    """
    group_keys = ["measure", "recorded_month"]
    histogram = materialise(
        vitals.withColumn("recorded_month", truncate_to_month("recorded_at"))
        .unpivot("recorded_month", ["heart_rate", "sp_02"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("frequency"))
        .withColumn("recorded_month", F.expr("explode(array(recorded_month, NULL))"))
        .groupBy(*group_keys, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return (
        rank_histogram(histogram, group_keys, slice_by=F.shiftright("value", 10))
        .withColumn(
            "percent", F.explode(F.lit(list(percentiles)).cast("array<bigint>"))
        )
        .withColumn("rank", F.expr("greatest((percent * total + 99) div 100, 1)"))
        .filter("smaller < rank AND rank <= smaller + frequency")
        .selectExpr(*group_keys, "percent", "total AS value_count", "value AS estimate")
    )


def daily_summaries(vitals: DataFrame) -> DataFrame:
    """Compute each day's reading count and a mergeable HyperLogLog sketch of its patients."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("patient_key"), SKETCH_PRECISION)
    return vitals.groupBy(F.to_date("recorded_at").alias("recorded_day")).agg(
        F.count("*").alias("readings"), sketch.alias("patient_sketch")
    )


def estimate_patients_between(
    summaries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the reading count and estimated distinct patients for an inclusive date range."""
    return summaries.filter(F.col("recorded_day").between(first_day, last_day)).agg(
        F.expr("coalesce(sum(readings), 0) AS readings"),
        F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias("patients"),
    )


def estimate_rolling_patients(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct patients for each summarised day and its trailing window of ``days``."""
    return (
        summaries.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("recorded_day", "age").alias("recorded_day"))
        .agg(
            F.expr("max(readings) FILTER (WHERE age = 0) AS readings"),
            F.expr(
                "max(hll_sketch_estimate(patient_sketch)) FILTER (WHERE age = 0) AS patients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias(
                f"patients_{days}d"
            ),
        )
        .filter("readings IS NOT NULL")
    )


def find_heavy_hitter_encounters(vitals: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the encounters that account for at least ``share`` of a month's readings.

    Uses a fixed-size frequent-items sketch instead of exact counts per encounter. With 20 / share
    counters the error is well under a quarter of ``share``, so the threshold is three quarters
    of it. False positives are possible, but none has less than half of ``share``.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(20 / share)
    return (
        vitals.groupBy(truncate_to_month("recorded_at").alias("recorded_month"))
        .agg(
            F.expr(f"approx_top_k(encounter_id, {top_k}, {num_counters}) AS heaviest"),
            F.count("*").alias("month_readings"),
        )
        .selectExpr(
            "recorded_month",
            "inline(heaviest) AS (encounter_id, readings)",
            "month_readings",
        )
        .filter(F.col("readings") >= 0.75 * share * F.col("month_readings"))
    )
