"""Edge-case tests for incremental mart updates. All patients and readings are synthetic."""

from __future__ import annotations

import pytest

from stayline import build_mart
from stayline.functions.times import DAY, HOUR
from stayline.plans.mart import MART_TABLE
from stayline.publishing.merges import ChangeLedger
from stayline.publishing.upkeep import IncrementalMart
from tests.rows import (
    NOON,
    by_first_column,
    encounter,
    make_feeds,
    reading,
    make_sources,
)


def means_by_encounter(incremental):
    rows = by_first_column(
        incremental.mart.read().select("encounter_id", "avg_heart_rate_final_24h")
    )
    return {encounter_id: mean for encounter_id, (mean,) in rows.items()}


def with_encounter_id(record, encounter_id):
    return record[0], encounter_id, *record[2:]


def with_record_id(record_id, record):
    return record_id, *record[1:]


def test_reading_included_by_discharge_update_can_be_reassigned(
    spark, warehouse, monkeypatch
):
    early = reading("E", NOON, 60)
    other = reading("E", NOON, 80)
    stay = encounter("E", "P", NOON, NOON + 9 * DAY)
    incremental = IncrementalMart(
        warehouse, make_sources(spark, encounters=[stay], vitals=[early, other])
    )
    incremental.apply(
        make_feeds(
            spark, encounters=[(1, False, encounter("E", "P", NOON, NOON + HOUR))]
        )
    )
    assert means_by_encounter(incremental) == {"E": 70}

    def fail_upsert(*args, **kwargs):
        raise InterruptedError

    reassignment = make_feeds(
        spark, vitals=[(1, False, with_encounter_id(early, "unknown"))]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental.mart, "upsert", fail_upsert)
        incremental.apply(reassignment)
    incremental.apply(reassignment)
    assert means_by_encounter(incremental) == {"E": 80}


def test_incremental_updates_resume_from_published_mart(spark, warehouse):
    first, second, inserted = (
        reading("E", NOON, heart_rate) for heart_rate in (60, 70, 110)
    )
    stays = [encounter("E", "P", NOON)]
    updated_sources = make_sources(
        spark, encounters=stays, vitals=[first, second, inserted]
    )
    warehouse.store(MART_TABLE, build_mart(updated_sources))
    ledger = ChangeLedger(warehouse, "mart", "vitals")
    ledger.record(
        ledger.news_in(make_feeds(spark, vitals=[(1, False, inserted)]).vitals)
    )

    incremental = IncrementalMart(
        warehouse, make_sources(spark, encounters=stays, vitals=[first, second])
    )
    assert means_by_encounter(incremental) == {"E": 80}
    incremental.apply(
        make_feeds(spark, vitals=[(2, False, with_encounter_id(inserted, "unknown"))])
    )
    assert means_by_encounter(incremental) == {"E": 65}
    incremental.apply(
        make_feeds(spark, vitals=[(3, True, with_encounter_id(first, "unknown"))])
    )
    assert means_by_encounter(incremental) == {"E": 70}


def test_handles_null_ids_duplicate_ids_and_empty_batches(spark, warehouse):
    duplicate = reading("closed", NOON, 90)
    initial_sources = make_sources(
        spark,
        encounters=[
            *[encounter("closed", None, NOON, NOON + DAY)] * 2,
            encounter("open", "P", NOON),
            encounter(None, "Q", NOON),
        ],
        vitals=[
            duplicate,
            duplicate,
            with_encounter_id(duplicate, "open"),
            with_record_id(None, reading("closed", NOON, 60)),
            reading("open", NOON - 5 * DAY, 50),
            reading("open", None, 200),
            reading(None, NOON, 200),
        ],
    )
    incremental = IncrementalMart(warehouse, initial_sources)
    incremental.apply(make_feeds(spark))
    assert means_by_encounter(incremental) == {"closed": 80, "open": 90, None: None}

    without_id = with_record_id(None, reading("closed", NOON, 70))
    without_time = reading("closed", None, 200)
    messages = [
        (1, True, with_encounter_id(duplicate, "")),
        (2, False, without_id),
        (3, False, without_time),
    ]
    incremental.apply(make_feeds(spark, vitals=messages * 2))
    assert means_by_encounter(incremental) == {"closed": 65, "open": 50, None: None}
