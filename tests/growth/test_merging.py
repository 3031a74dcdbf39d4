"""Tests that merging an update feed does not shuffle the target table by ID."""

from __future__ import annotations

from pyspark.sql import functions as F

from stayline.publishing.merges import VitalsTable
from tests.growth.metrics import to_update_messages, readings, rows_shuffled


def test_merge_shuffles_unchanged_readings_only_to_partition_by_month(
    spark, warehouse, no_broadcasts
):
    target = VitalsTable(warehouse, readings(spark, 10_000))
    updates = to_update_messages(
        readings(spark, 20).withColumn("sp_02", F.lit(1).cast("long"))
    )
    assert rows_shuffled(spark, lambda: target.merge(updates)) < 11_000
    merged = target.table.read()
    assert (merged.count(), merged.filter("sp_02 = 1").count()) == (10_000, 20)
