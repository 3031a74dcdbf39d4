"""Tests for streaming table state after each micro-batch, with late and out-of-order input."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stayline.functions.times import DAY, HOUR
from stayline.sources.frames import create_small_dataframe
from stayline.sources.inputs import read_input
from stayline.sources.schemas import INPUTS
from stayline.sources.tables import by_day
from stayline.streaming import intake, live_stays, live_vitals
from stayline.streaming.csv_files import ingest_files
from stayline.streaming.runner import file_stream, replay_input, run_stream
from tests.landing import LandingZone
from tests.rows import (
    NOON,
    by_first_column,
    encounter,
    reading,
    make_sources,
    sorted_tuples,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to a table's input directory and returns its stream."""

    def append_rows(table_name, *rows):
        input_dir = str(tmp_path / table_name)
        create_small_dataframe(spark, rows, INPUTS[table_name]).write.mode(
            "append"
        ).parquet(input_dir)
        return file_stream(spark, 100).schema(INPUTS[table_name]).parquet(input_dir)

    return append_rows


def corrupt_partition(table, partition):
    """Corrupt a partition's files on purpose, so that any job that opens them fails."""
    files = list(Path(table.path).glob(f"*/*={partition}/*.parquet"))
    assert files
    for file in files:
        file.write_text("not Parquet")


@pytest.mark.parametrize("files", [1, 7])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, awkward_dir, warehouse, tmp_path, files
):
    vitals = read_input(spark, awkward_dir, "vitals")
    vitals.repartition(files).write.parquet(str(tmp_path / "vitals.parquet"))
    batches = []
    for _ in range(2):
        stream = replay_input(str(tmp_path), "vitals", warehouse)
        run_stream(
            stream,
            warehouse,
            "test",
            lambda batch_df, _: batches.append(sorted_tuples(batch_df)),
        )
    assert len(batches) >= 3
    assert sorted(
        (row for batch in batches for row in batch), key=repr
    ) == sorted_tuples(vitals)


def test_polling_stream_processes_new_files_until_stopped(arrive, warehouse):
    def process_batch(batch_df, batch_id):
        if batch_id.number == 0:
            arrive("vitals", reading("later", NOON))
        else:
            raise RuntimeError(f"stopped after seeing {batch_df.first().encounter_id}")

    stream = arrive("vitals", reading("first", NOON))
    with pytest.raises(StreamingQueryException, match="stopped after seeing later"):
        run_stream(
            stream, warehouse, "test", process_batch, every=timedelta(seconds=0.2)
        )


def test_deduplication_drops_arbitrarily_late_duplicates(arrive, warehouse):
    original = reading("E", NOON, None, 95)
    years_later = reading("E", NOON + 900 * DAY)
    corrected = (*original[:4], 70, 95)
    intake.deduplicate_readings(
        arrive("vitals", original, original, years_later), warehouse
    )
    table = intake.deduplicate_readings(
        arrive("vitals", original, corrected), warehouse
    )
    assert sorted_tuples(table.read()) == sorted(
        [original, corrected, years_later], key=repr
    )


def test_duplicate_message_is_counted_and_quarantined_once(arrive, warehouse):
    invalid = (1, NOON, False, *reading("E", NOON - 2 * DAY, 999, None))
    valid = (2, NOON + HOUR / 2, False, *reading("E", NOON, 70, 98))
    intake.check_readings(arrive("vital_updates", invalid), warehouse)
    report = intake.check_readings(arrive("vital_updates", invalid, valid), warehouse)
    assert sorted_tuples(report.read()) == [(NOON, 2, 0, 1, 1, 1, False)]
    assert sorted_tuples(warehouse.table("vitals_quarantine").read()) == [invalid]


def test_late_reading_updates_sliding_windows(arrive, warehouse):
    on_time_stream = arrive(
        "vitals", reading("E", NOON, 60), reading("E", NOON + 900 * DAY, 1)
    )
    live_vitals.maintain_sliding_statistics(on_time_stream, warehouse)
    late_stream = arrive("vitals", reading("E", NOON - HOUR, 80))
    table = live_vitals.maintain_sliding_statistics(late_stream, warehouse)
    means = by_first_column(table.read().select("window_start", "avg_heart_rate"))
    assert [means[NOON - hours * HOUR][0] for hours in (24, 18, 12, 6, 0)] == [
        80,
        70,
        70,
        70,
        60,
    ]
    assert not Path(warehouse.folder("sliding_vitals_checkpoint/state")).exists()


def test_newer_reading_advances_final_window_of_open_stay(spark, arrive, warehouse):
    stays = make_sources(spark, encounters=[encounter("E", "P", NOON)]).encounters
    steps = [(0, 60, 0, 60), (20, 80, 20, 70), (30, None, 30, 80), (5, 1, 30, 80)]
    for hours, heart_rate, end_hours, mean in steps:
        stream = arrive("vitals", reading("E", NOON + hours * HOUR, heart_rate))
        row = (
            live_vitals.maintain_final_statistics(stream, stays, warehouse)
            .read()
            .first()
        )
        assert (row.end_of_encounter, row.avg_heart_rate_final_24h) == (
            NOON + end_hours * HOUR,
            mean,
        )


def test_late_reading_merges_two_sessions(arrive, warehouse):
    initial_stream = arrive(
        "vitals", reading("E", NOON, 60, 99), reading("E", NOON + 16 * HOUR, 90)
    )
    assert live_vitals.maintain_sessions(initial_stream, warehouse).read().count() == 2
    late_stream = arrive("vitals", reading("E", NOON + 8 * HOUR, None, 91))
    sessions = live_vitals.maintain_sessions(late_stream, warehouse)
    assert sorted_tuples(sessions.read()) == [("E", NOON, NOON + 16 * HOUR, 3, 90, 91)]


def test_alert_requires_index_stay_and_updates_to_more_recent_discharge(
    spark, arrive, warehouse
):
    readmission = encounter("back", "P", NOON + 20 * DAY)
    steps = [
        ([readmission], []),
        ([encounter("far", "P", NOON - DAY, NOON), readmission], [("back", "far", 20)]),
        (
            [encounter("near", "P", NOON - 90 * DAY, NOON + 18 * DAY)],
            [("back", "near", 2)],
        ),
    ]
    for new_encounters, expected in steps:
        stream = arrive("encounters", *new_encounters)
        alerts = live_stays.raise_alerts(
            stream, make_sources(spark).diagnoses, warehouse
        ).read()
        assert sorted_tuples(alerts.drop("patient_key", "admission_date")) == expected


def test_watchlist_entry_is_removed_restored_and_expired(spark, arrive, warehouse):
    snapshot = make_sources(
        spark, encounters=[encounter("watched", "P", NOON - DAY, NOON)]
    ).encounters
    readmission = encounter("back", "P", NOON + DAY)
    steps = [
        ([], 2, 1),
        ([(5, NOON, False, *readmission)], 2, 0),
        ([(7, NOON, True, *readmission)], 2, 1),
        ([(6, NOON, False, *readmission)], 29, 1),
        ([], 30, 0),
    ]
    for messages, day, expected_count in steps:
        updates = arrive("encounter_updates", *messages)
        table = live_stays.maintain_watchlist(
            snapshot, updates, warehouse, NOON + day * DAY
        )
        assert table.read().count() == expected_count


def test_ingestion_loads_files_once_and_continues_past_corrupt_file(
    tmp_path, warehouse
):
    landing = LandingZone(tmp_path / "landing")
    record = "V1,E1,P1,2024-01-01,70,98"
    landing.deliver("bad.csv", "vitals", 1, [record, "made-up corrupt line"])
    landing.deliver("first one.csv", "vitals", 1, [record, record])
    landing.deliver("stray.csv", "vitals", None, [record])
    ingest_files(landing.path, warehouse, files_per_batch=2)
    landing.deliver("second.csv.gz", "vitals", 2, [record])
    report = ingest_files(landing.path, warehouse).drop("source_table", "load_no")
    assert by_first_column(report) == {
        "bad.csv": (2, 1, 0),
        "first one.csv": (2, 0, 2),
        "second.csv.gz": (1, 0, 1),
    }


def test_file_and_manifest_entry_can_arrive_in_either_order(tmp_path, warehouse):
    landing = LandingZone(tmp_path / "landing")
    contents = "header\nV1,E1,P1,2024-01-01,70,98\n"
    Path(landing.path, "early.csv").write_text(contents)
    Path(landing.path, "empty.csv").touch()
    Path(landing.path, "large.1").write_text(contents)
    for name in ("late.csv", "empty.csv"):
        landing.announce(name, "vitals", 1)
    for volume in (1, 2):
        landing.announce(
            "large.csv", "vitals", 1, stored_as=f"large.{volume}", volume=volume
        )
    assert sorted_tuples(ingest_files(landing.path, warehouse)) == [
        ("empty.csv", "vitals", 1, 0, 0, 0)
    ]

    landing.announce("early.csv", "vitals", 1)
    Path(landing.path, "late.csv").write_text(contents)
    Path(landing.path, "large.2").write_text("header\nmade-up corrupt line\n")
    for _ in range(2):
        report = ingest_files(landing.path, warehouse).drop("source_table", "load_no")
        assert by_first_column(report) == {
            "early.csv": (1, 0, 1),
            "late.csv": (1, 0, 1),
            "empty.csv": (0, 0, 0),
            "large.csv": (2, 1, 0),
        }


def test_deduplication_reads_only_affected_day_partitions(arrive, warehouse):
    daily = by_day("recorded_day", "recorded_at")
    first_reading = reading("E", NOON)
    stream = arrive("vitals", first_reading, reading("E", NOON + DAY))
    table = intake.deduplicate_readings(stream, warehouse, partitioning=daily)
    corrupt_partition(table, "2023-03-02")
    stream = arrive("vitals", first_reading, reading("E", NOON + HOUR))
    table = intake.deduplicate_readings(stream, warehouse, partitioning=daily)
    assert table.read(["2023-03-01"]).count() == 2


def test_alerts_prune_month_partitions_outside_readmission_window(
    spark, arrive, warehouse
):
    old_stay = encounter("old", "P", NOON - 90 * DAY)
    index_stay = encounter("index", "P", NOON, NOON)
    diagnoses = make_sources(spark).diagnoses
    live_stays.raise_alerts(
        arrive("encounters", old_stay, index_stay), diagnoses, warehouse
    )
    corrupt_partition(warehouse.table("arrived_stays"), "2022-12-01")
    stream = arrive("encounters", encounter("back", "P", NOON + DAY))
    alerts = live_stays.raise_alerts(stream, diagnoses, warehouse).read()
    assert sorted_tuples(alerts) == [("back", "P", NOON + DAY, "index", 1)]
