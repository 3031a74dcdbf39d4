"""Apply change data capture (CDC) updates. The highest ``update_id`` per record ID wins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import timestamp_ntz_literal
from stayline.operators.pruning import BloomFilter


def latest_changes(updates: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate updates to the latest one per record ID, regardless of arrival order."""
    payload_cols = [
        name for name in updates.columns if name not in (id_col, "update_id")
    ]
    latest_update = F.max(F.struct("update_id", *payload_cols)).alias("newest")
    return updates.groupBy(id_col).agg(latest_update).select(id_col, "newest.*")


def apply_changes(target: DataFrame, changes: DataFrame, id_col: str) -> DataFrame:
    """Apply the upserts and deletes from ``latest_changes`` to ``target``.

    Each change replaces or deletes all rows with its ID, and new IDs are inserted. The target is
    read twice so that only rows whose ID may have a change are shuffled. The ID column must have
    the same type on both sides.
    """
    bloom_filter = BloomFilter(changes, id_col, wide=True)
    false_positives = bloom_filter(target).join(
        changes.select(id_col), id_col, "left_anti"
    )
    unchanged = bloom_filter.rejected(target).unionByName(false_positives)
    return (
        changes.filter("NOT is_deleted").select(*target.columns).unionByName(unchanged)
    )


def split_by_arrival(
    updates: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split updates into batches by ``received_at``, starting a new batch at each cutoff."""
    batches = []
    for cutoff in sorted(cutoffs):
        is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
        batches.append(updates.filter(is_before_cutoff))
        updates = updates.filter(~is_before_cutoff)
    return [*batches, updates]
