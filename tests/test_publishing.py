"""Test what the publishing jobs write, report and leave unchanged."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayline import build_mart, loaded_sources, process_delivery, publish_mart
from stayline.functions.times import DAY, HOUR, instant
from stayline.publishing import export, refresh
from stayline.publishing.history import backfill_snapshots
from stayline.publishing.merges import EncountersTable, VitalsTable
from stayline.publishing.upkeep import IncrementalMart
from stayline.sources.scratch import materialise
from tests.landing import LandingZone
from tests.rows import (
    NOON,
    by_first_column,
    diagnosis,
    encounter,
    feed,
    make_feeds,
    reading,
    make_sources,
    sorted_tuples,
)


def test_publish_reports_duplicates_and_overwrites_mart(spark, warehouse):
    mart = warehouse.table("mart")
    first = publish_mart(
        make_sources(spark, encounters=[encounter("A", "P", NOON)] * 3), mart
    )
    second = publish_mart(
        make_sources(spark, encounters=[encounter("B", "P", NOON)]), mart
    )
    assert (first.repeated_encounter_rows, second.repeated_encounter_rows) == (2, 0)
    assert sorted_tuples(mart.read().select("encounter_id")) == [("B",)]
    assert first.rows.first()._loaded_at < second.rows.first()._loaded_at


def test_stale_message_does_not_revert_newer_update_or_delete(spark, warehouse):
    a = encounter("A", "P", NOON, NOON + DAY)
    b = encounter("B", "P", NOON)
    target = EncountersTable(
        warehouse, make_sources(spark, encounters=[a, a, b]).encounters
    )
    reopened = encounter("A", "Q", NOON)
    newer = feed(spark, "encounters", (8, False, reopened), (9, True, b))
    for batch in (
        newer,
        feed(spark, "encounters", (1, False, a), (2, False, b)),
        newer,
    ):
        target.merge(batch)
        assert sorted_tuples(target.table.read()) == [(*reopened, 8)]


def test_upsert_moves_reading_between_partitions_without_rewriting_others(
    spark, warehouse
):
    march = reading("E", NOON, 70)
    may = reading("E", NOON + 70 * DAY, 80)
    target = VitalsTable(
        warehouse, make_sources(spark, vitals=[march, march, may]).vitals
    )
    may_files = target.table.read(["2023-05-01"]).inputFiles()
    april = (*march[:3], NOON + 40 * DAY, None, 90)
    target.merge(feed(spark, "vitals", (1, False, april)))
    assert sorted_tuples(target.table.read(["2023-03-01"])) == []
    assert sorted_tuples(target.table.read(["2023-04-01"])) == [april]
    assert target.table.read(["2023-05-01"]).inputFiles() == may_files


def test_reassigning_diagnosis_recomputes_only_old_and_new_patients(spark, warehouse):
    shared_code = diagnosis("return", "X")
    initial_sources = make_sources(
        spark,
        encounters=[
            encounter("open", "P", NOON),
            encounter("return", "P", NOON + DAY),
            encounter("receiver", "Q", NOON),
            encounter("bystander", "R", NOON),
        ],
        diagnoses=[diagnosis("open", "X"), shared_code],
    )
    incremental = IncrementalMart(warehouse, initial_sources, loaded_at=NOON)
    feeds = make_feeds(
        spark, diagnoses=[(1, False, (shared_code[0], "receiver", *shared_code[2:]))]
    )
    incremental.apply(feeds, loaded_at=NOON + HOUR)
    incremental.apply(feeds, loaded_at=NOON + DAY)
    is_recomputed = F.col("_loaded_at") == instant(NOON + HOUR)
    mart = incremental.mart.read().select(
        "encounter_id", "is_readmitted", "dx_count", is_recomputed
    )
    assert by_first_column(mart) == {
        "open": (False, 1, True),
        "return": (False, 0, True),
        "receiver": (False, 1, True),
        "bystander": (False, 0, False),
    }


def test_deleting_latest_reading_moves_open_stay_window_back(spark, warehouse):
    old = reading("E", NOON, 60)
    new = reading("E", NOON + 9 * DAY, 90)
    initial_sources = make_sources(
        spark, encounters=[encounter("E", "P", NOON)], vitals=[old]
    )
    incremental = IncrementalMart(warehouse, initial_sources)
    messages = [(1, False, new), (2, True, new)]
    for num_messages, expected_mean in [(1, 90), (2, 60)]:
        incremental.catch_up(
            make_feeds(spark, vitals=messages[:num_messages]), cuts=[NOON]
        )
        assert incremental.mart.read().first().avg_heart_rate_final_24h == expected_mean


def test_backfill_builds_only_missing_snapshots(spark, warehouse):
    sources = make_sources(
        spark, encounters=[encounter("E", "P", NOON, NOON + 3 * DAY)]
    )
    during_stay = date(2023, 3, 2)
    after_discharge = date(2023, 3, 9)
    first_files = backfill_snapshots(sources, warehouse, [during_stay]).inputFiles()
    snapshots = backfill_snapshots(sources, warehouse, [during_stay, after_discharge])
    assert set(first_files) < set(snapshots.inputFiles())
    assert by_first_column(snapshots.select("snapshot_date", "discharge_date")) == {
        during_stay: (None,),
        after_discharge: (NOON + 3 * DAY,),
    }


@pytest.fixture(scope="module")
def awkward_mart(spark):
    texts = [
        "",
        " x ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#",
        "NULL",
        "ü😀",
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    stays = [
        encounter(
            f"E{text}", text, NOON.replace(microsecond=n) + 9 * n * DAY, None, text
        )
        for n, text in enumerate(texts)
    ]
    return materialise(build_mart(make_sources(spark, encounters=stays)))


def test_export_round_trips_and_rerun_replaces_it(spark, awkward_mart, tmp_path):
    output_dir = str(tmp_path)
    for mart in (awkward_mart, awkward_mart.filter("month(admission_date) = 4")):
        manifest = export.export_by_month(mart, output_dir)
        export_path = export.current_export_path(spark, output_dir)
        assert sorted_tuples(
            export.read_export(spark, export_path).drop("admission_month")
        ) == sorted_tuples(mart)
        assert (
            len(list(Path(export_path).glob("months/*/*.csv.gz"))) == manifest.count()
        )


def test_export_failing_round_trip_check_is_not_published(
    spark, awkward_mart, tmp_path, monkeypatch
):
    monkeypatch.setitem(export.CSV_OPTIONS, "ignoreLeadingWhiteSpace", True)
    with pytest.raises(export.ExportMismatchError):
        export.export_by_month(awkward_mart, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        export.current_export_path(spark, str(tmp_path))


def test_delivery_is_published_with_data_quality_issues_reported(tmp_path, warehouse):
    landing = LandingZone(tmp_path / "landing")
    # Synthetic records: E1 is duplicated with different formatting and E2 has conflicting rows.
    records = [
        "E1,P,Inpatient,Urgent,2024-01-01,2024-01-02",
        '"E1",P,Inpatient,Urgent,2024-01-01T00:00:00,2024-01-02',
        "E2,P,Inpatient,Urgent,2024-01-09,",
        "E2,P,Inpatient,Elective,2024-01-09,",
    ]
    landing.deliver("e.csv", "encounters", 1, records)
    landing.deliver("d.csv", "diagnoses", 1, ["too,short"])
    landing.deliver("v.csv.gz", "vitals", 1, ["V1,E1,P,2024-01-02,999,98"])
    delivery = process_delivery(landing.path, warehouse)

    assert sorted_tuples(delivery.mart.select("encounter_id", "is_readmitted")) == [
        ("E1", False)
    ]
    assert sorted_tuples(delivery.encounter_id_report) == [
        ("E1", 2, 1, "merged", []),
        ("E2", 2, 2, "excluded", ["admission_type"]),
    ]
    assert (
        delivery.load_report.filter("NOT accepted").first().source_table == "diagnoses"
    )
    failed_checks = delivery.check_report.filter("NOT passed")
    assert sorted_tuples(failed_checks) == [
        ("quality", "invalid_avg_heart_rate", 1, False)
    ]
    assert delivery.check_report.count() == 9 and not delivery.checks_passed

    refreshed = refresh.refresh_mart(loaded_sources(warehouse), warehouse)
    assert sorted_tuples(refreshed.rows.drop("_loaded_at")) == sorted_tuples(
        delivery.mart.drop("_loaded_at")
    )
    quarantined = warehouse.table("encounter_quarantine").read()
    assert sorted_tuples(quarantined.select("admission_type")) == [
        ("Elective",),
        ("Urgent",),
    ]
    assert warehouse.table("encounters").read().count() == 4


def test_mart_with_duplicate_stay_is_not_published(spark, warehouse, monkeypatch):
    sources = make_sources(spark, encounters=[encounter("A", "P", NOON)])
    mart = warehouse.table("mart")
    published = publish_mart(sources, mart).rows
    monkeypatch.setattr(refresh, "build_mart", lambda *_: published.union(published))
    with pytest.raises(refresh.GrainViolationError, match="holds A more than once"):
        publish_mart(sources, mart)
    assert sorted_tuples(mart.read()) == sorted_tuples(published)
