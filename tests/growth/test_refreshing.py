"""Tests that a mart refresh shuffles only slightly more rows than the initial build."""

from __future__ import annotations

from stayline.functions.times import DAY, HOUR
from stayline.operators import pruning
from stayline.operators.changes import apply_changes
from stayline.operators.joins import interval_join
from stayline.plans.cohort import select_stays
from stayline.plans.returns import flag_readmissions
from stayline.publishing.queries import mart_refresh
from stayline.publishing.refresh import publish_mart
from stayline.quality.keys import find_duplicate_encounters
from stayline.sources.updated import read_updated_sources
from tests.awkward_data import write_tables
from tests.growth.metrics import (
    to_update_messages,
    force_evaluation,
    readings,
    rows_shuffled,
)
from tests.rows import NOON, diagnosis, encounter, reading, make_sources, sorted_tuples


def test_refresh_shuffles_unchanged_readings_once(
    spark, tmp_path, warehouse, no_broadcasts
):
    vitals = [reading("E", NOON, 70, 95) for _ in range(10_000)] + [
        reading("E", NOON, 70, 50)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        encounters=[encounter("E", "P", NOON, NOON + DAY)],
        vitals=vitals,
        vital_updates=[(1, NOON, True, *vitals[-1])],
    )
    mart = warehouse.table("mart")

    def refresh():
        publish_mart(read_updated_sources(spark, data_dir), mart)

    assert rows_shuffled(spark, refresh) < 11_000
    assert mart.read().first().min_spo2_final_24h == 95


def test_readings_far_from_stay_end_are_not_shuffled(
    spark, tmp_path, warehouse, no_broadcasts
):
    vitals = [reading("E", NOON + hour * HOUR, hour, 95) for hour in range(5000)]
    data_dir = write_tables(
        tmp_path / "tables",
        encounters=[encounter("E", "P", NOON)],
        vitals=vitals,
        encounter_updates=[
            (1, NOON, False, *encounter("E", "P", NOON, NOON + 2 * DAY))
        ],
    )
    assert rows_shuffled(spark, lambda: mart_refresh(spark, data_dir, warehouse)) < 300
    assert (
        warehouse.table("readmission_mart").read().first().avg_heart_rate_final_24h
        == 36
    )


def test_unneeded_diagnosis_codes_are_pruned_before_shuffle(spark, no_broadcasts):
    discharged = [encounter(f"E{n}", f"P{n}", NOON, NOON + DAY) for n in range(50)]
    diagnoses = [diagnosis(stay[0], f"C{n}") for stay in discharged for n in range(100)]
    sources = make_sources(
        spark,
        encounters=[*discharged, encounter("open", "P7", NOON - 3 * DAY)],
        diagnoses=[*diagnoses, diagnosis("open", "C42")],
    )
    flags = flag_readmissions(sources.encounters, sources.diagnoses)
    assert rows_shuffled(spark, lambda: force_evaluation(flags)) < 1000
    assert sorted_tuples(flags.filter("is_readmitted")) == [("open", True, 3)]


def test_unique_encounters_are_shuffled_only_for_counting(spark, no_broadcasts):
    unique = [encounter(f"E{n}", "P", NOON) for n in range(2000)]
    duplicates = [
        unique[0],
        encounter("E1", "Q", NOON),
        *[encounter(None, "P", NOON)] * 2,
    ]
    report = find_duplicate_encounters(
        make_sources(spark, encounters=unique + duplicates).encounters
    )
    assert rows_shuffled(spark, lambda: force_evaluation(report)) < 2100
    assert sorted_tuples(report.select("encounter_id", "records", "action")) == [
        ("E0", 2, "merged"),
        ("E1", 2, "excluded"),
        (None, 2, "merged"),
    ]


def test_large_feed_avoids_shuffling_most_unchanged_rows(
    spark, monkeypatch, no_broadcasts
):
    # With 16 words, 320 changes give the Bloom filter the same load as 20 million at full size.
    monkeypatch.setattr(pruning, "SIEVE_WORD_BITS", 4)
    updated = apply_changes(
        readings(spark, 20_000), to_update_messages(readings(spark, 320)), "vital_id"
    )
    assert rows_shuffled(spark, lambda: force_evaluation(updated)) < 1500
    assert updated.count() == 20_000


def test_partitioning_by_id_does_not_change_selected_stays(spark):
    records = [
        encounter(key, patient, NOON) for key in ("E", None) for patient in ("P", None)
    ]
    sources = make_sources(
        spark, encounters=[*records * 2, encounter("F", "P", NOON, None, "Elective")]
    )
    assert sorted_tuples(select_stays(sources.encounters, by_id=True)) == sorted(
        records, key=repr
    )


def test_pruning_keeps_all_matches_when_join_key_types_differ(spark):
    points = readings(spark, 100).selectExpr("int(vital_id) AS key", "recorded_at")
    intervals = points.selectExpr(
        "bigint(key) AS key", "recorded_at AS since", "recorded_at AS until"
    )
    assert (
        interval_join(
            points, intervals, ["key"], "recorded_at", "since", "until"
        ).count()
        == 100
    )
