"""Tests that incremental mart updates avoid redundant scans and do not reshuffle past batches."""

from __future__ import annotations

from stayline import Warehouse
from stayline.functions.times import DAY
from stayline.publishing.merges import ChangeLedger
from stayline.publishing.upkeep import IncrementalMart
from tests.growth.metrics import to_update_messages, readings, rows_read, rows_shuffled
from tests.rows import NOON, encounter, make_feeds, reading, make_sources


def test_small_batch_shuffles_few_rows_after_large_batches(spark, no_broadcasts):
    warehouse = Warehouse.scratch(spark)
    sources = make_sources(spark, encounters=[encounter("E", "Q", NOON, NOON + DAY)])
    incremental_mart = IncrementalMart(warehouse, sources)
    ledger = ChangeLedger(warehouse, "mart", "vitals")
    for first_update_id in (0, 5000):
        ledger.record(
            ledger.news_in(to_update_messages(readings(spark, 5000), first_update_id))
        )
    batch = make_feeds(spark, vitals=[(10_000, False, reading("E", NOON, 70))])
    assert rows_shuffled(spark, lambda: incremental_mart.apply(batch)) < 300
    assert incremental_mart.mart.read().first().avg_heart_rate_final_24h == 70


def test_vitals_are_scanned_twice_on_initial_load_and_once_per_batch(
    spark, warehouse, no_broadcasts
):
    num_rows = 20_000
    sources = make_sources(spark, encounters=[encounter("0", "Q", NOON, NOON + DAY)])
    sources = sources._replace(
        vitals=warehouse.store("vitals", readings(spark, num_rows))
    )
    assert (
        rows_read(spark, lambda: IncrementalMart(warehouse, sources)) // num_rows == 2
    )

    incremental_mart = IncrementalMart(warehouse, sources)
    batch = make_feeds(spark, vitals=[(1, False, ("3", "0", "P", NOON, 70, 50))])
    assert rows_read(spark, lambda: incremental_mart.apply(batch)) // num_rows == 1
    assert incremental_mart.mart.read().first().min_spo2_final_24h == 50
