"""Test the physical plan properties that determine performance on a cluster."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from stayline import Warehouse, build_mart, read_sources
from stayline.analytics.queries import frequent_returners
from stayline.functions.times import DAY
from stayline.mining.similarity import find_neighbours
from stayline.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    interval_join,
    salted_join,
)
from stayline.operators.scans import with_running_aggregates, cumulative_aggregate
from stayline.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
)
from stayline.plans.all_returns import count_returns
from stayline.publishing.upkeep import IncrementalMart
from tests.rows import NOON, encounter, make_feeds, reading, make_sources


@pytest.fixture
def plan_of(capsys, settings):
    """Return an explain helper, with auto-broadcast disabled to mimic cluster-scale inputs."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, settings):
    """Create a year of rows, a third of them under one key, and fix shuffle partitions at 64."""
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.stayline.hotKeyRows", "100")
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 9 MINUTES AS at",
    )


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def rows_shuffled_by(spark, action):
    """Run an action and return the total shuffle records written, from Spark's task metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_mart_runs_in_jvm_with_equi_joins_and_pruned_scans(spark, sample_dir, plan_of):
    plan = plan_of(build_mart(read_sources(spark, sample_dir)))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert "Not(EqualTo(admission_type,Elective))" in plan
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("vital_id|diagnosis_id|diagnosis_date", read_schemas)


def test_mart_scans_diagnoses_once_and_shuffles_at_most_twelve_times(
    spark, sample_dir, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    mart = build_mart(read_sources(spark, sample_dir))
    mart.collect()
    plan = (
        mart._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*diagnosis_code", plan)) == 1
    assert len(re.findall(r"- Exchange ", plan)) <= 12


def test_incremental_update_shuffle_is_independent_of_history_size(
    spark, no_broadcasts
):
    stays = [encounter("hot", "P", NOON), encounter("E", "Q", NOON, NOON + DAY)]
    new_readings = [reading("hot", NOON + 900 * DAY, 70), reading("E", NOON, 70)]
    feeds = make_feeds(
        spark, vitals=[(n, False, row) for n, row in enumerate(new_readings)]
    )

    def count_shuffled_rows(num_readings):
        history = spark.range(num_readings).selectExpr(
            "string(id) AS vital_id",
            "if(id % 3 = 0, 'hot', string(id div 9)) AS encounter_id",
            "'P' AS patient_key",
            "TIMESTAMP_NTZ '2023-03-01' + id * INTERVAL 5 MINUTES AS recorded_at",
            "80L AS heart_rate",
            "97L AS sp_02",
        )
        initial_sources = make_sources(spark, encounters=stays)._replace(vitals=history)
        incremental = IncrementalMart(Warehouse.scratch(spark), initial_sources)
        return rows_shuffled_by(spark, lambda: incremental.apply(feeds))

    assert count_shuffled_rows(60_000) == count_shuffled_rows(600) < 300


def make_open_stays(spark, num_stays, codes_per_stay, num_patients):
    """Create undischarged stays spanning 14 days, with random diagnoses drawn from 300 codes."""
    ids = spark.range(num_stays).selectExpr("id", "string(id) AS encounter_id")
    encounters = ids.selectExpr(
        "encounter_id",
        f"string(id % {num_patients}) AS patient_key",
        f"TIMESTAMP_NTZ '2023-03-01' + INTERVAL 14 DAYS * (id / {num_stays}) AS admission_date",
        "CAST(NULL AS timestamp_ntz) AS discharge_date",
    )
    exploded = ids.withColumn("n", F.expr(f"explode(sequence(1, {codes_per_stay}))"))
    code_expr = "string(pmod(xxhash64(id, n), 300)) AS diagnosis_code"
    return encounters, exploded.selectExpr("encounter_id", code_expr)


def test_count_returns_shuffle_scales_linearly_for_hot_patient_key(
    spark, no_broadcasts
):
    def count_shuffled_rows(num_stays):
        return rows_shuffled_by(
            spark,
            lambda: count_returns(*make_open_stays(spark, num_stays, 2, 1)).count(),
        )

    assert count_shuffled_rows(24_000) <= 5 * count_shuffled_rows(6_000)


def test_find_neighbours_shuffle_scales_linearly_for_stays_with_many_codes(
    spark, no_broadcasts
):
    def count_shuffled_rows(num_stays):
        tables = make_open_stays(spark, num_stays, 12, num_stays)
        return rows_shuffled_by(spark, lambda: find_neighbours(*tables).count())

    assert count_shuffled_rows(12_000) <= 5 * count_shuffled_rows(3_000)


def test_frequent_returners_applies_partial_top_n_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 100, Partial" in plan_of(
        frequent_returners(spark, sample_dir)
    )


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    df = spark.range(10)
    for row_count, should_broadcast in [
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ]:
        joined = df.join(broadcast_if_small(df, row_count), "id")
        assert ("Broadcast" in plan_of(joined)) == should_broadcast


def test_plain_repartition_leaves_hot_key_in_one_partition(skewed):
    assert largest_partition_share(skewed.repartition("key")) > 1 / 3


def test_running_aggregates_spread_hot_key_across_partitions(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    aggregated = with_running_aggregates(
        skewed,
        ["key"],
        ["at"],
        hot=hot_keys,
        place=cumulative_aggregate(F.sum, F.lit(1)),
    )
    assert largest_partition_share(aggregated.filter("place > 0")) < 0.04


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_partition_share(
            salted_join(skewed, skewed.select("key").distinct(), ["key"])
        )
        < 0.04
    )


def test_interval_join_spreads_hot_key_across_partitions(skewed):
    intervals = skewed.groupBy("key").agg(
        F.min("at").alias("start"), F.max("at").alias("end")
    )
    assert (
        largest_partition_share(
            interval_join(skewed, intervals, ["key"], "at", "start", "end")
        )
        < 0.04
    )
