"""Tests that column profiling scales by adding tasks, keeping per-task memory bounded."""

from __future__ import annotations

from stayline.quality.profiles import profile_columns
from tests.growth.metrics import collect_stage_metrics
from tests.rows import sorted_tuples


def test_peak_memory_is_bounded_for_large_input_split(spark):
    df = spark.range(1_000_000, numPartitions=1).selectExpr("string(id) AS key")
    profile = []
    stages = collect_stage_metrics(
        spark, lambda: profile.extend(sorted_tuples(profile_columns(df)))
    )
    scan_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() >= 1_000_000
    ]
    assert scan_stages and all(
        stage.peakExecutionMemory() < 20_000_000 for stage in scan_stages
    )
    assert profile == [("key", 1_000_000, 0, 1_000_000, 1, 6)]


def test_merges_value_counts_across_batches_regardless_of_type(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "array(id % 3) AS listed", "if(id % 2 = 0, NULL, 0.5D) AS half"
    )
    assert sorted_tuples(profile_columns(df)) == [
        ("half", 30_000, 15_000, 1, 15_000, None),
        ("listed", 30_000, 0, 3, 10_000, None),
    ]
