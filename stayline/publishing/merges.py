"""Batch merges of change feeds into warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.changes import apply_changes, latest_changes
from stayline.operators.pruning import RowFilter, BloomFilter
from stayline.sources.schemas import ENCOUNTERS, FEED_NAMES, INPUTS, RECORD_IDS
from stayline.sources.scratch import materialise_and_count
from stayline.sources.tables import Warehouse, by_month

BY_RECORDED_MONTH = by_month("recorded_month", "recorded_at")


class ChangeSet(NamedTuple):
    """The materialised latest change for each record id, and the row count."""

    rows: DataFrame
    size: int


class ChangeLedger:
    """Tracks the latest change applied to each record of a source table, including deletes.

    Prevents a late or duplicate update from overwriting a newer one. Jobs write to the ledger
    last, so an interrupted job reprocesses the same changes on restart.
    """

    def __init__(self, warehouse: Warehouse, job: str, source_table: str) -> None:
        self.record_id = RECORD_IDS[source_table]
        self._table = warehouse.table(f"{job}_{source_table}_ledger")
        self._table.create(INPUTS[FEED_NAMES[source_table]])

    def read(self, narrow: RowFilter = lambda df: df) -> DataFrame:
        """Return the latest applied change per record, optionally filtered by ``narrow``."""
        return self._table.read(narrow=narrow)

    def history(self) -> DataFrame:
        """Return applied changes, possibly including superseded ones. Cheaper than ``read``."""
        return self._table.history()

    def news_in(self, updates: DataFrame) -> ChangeSet:
        """Return the batch's latest change per record, excluding stale or already applied ones."""
        history = BloomFilter(updates, self.record_id)(self.history())
        applied = history.selectExpr(
            f"{self.record_id} AS taken_id", "update_id AS taken_update"
        )
        is_stale = F.expr(f"{self.record_id} = taken_id AND update_id <= taken_update")
        pending = latest_changes(updates, self.record_id).join(
            applied, is_stale, "left_anti"
        )
        return ChangeSet(*materialise_and_count(pending.select(*history.columns)))

    def record(self, changes: ChangeSet) -> None:
        """Mark the changes as applied."""
        if changes.size:
            self._table.upsert(changes.rows, [self.record_id])


class EncountersTable:
    """The encounters table, with the update that last changed each row as ``last_update_id``."""

    def __init__(self, warehouse: Warehouse, initial: DataFrame) -> None:
        """Open the table, seeding it from ``initial`` if it does not exist."""
        self.table = warehouse.table("current_encounters")
        self._ledger = ChangeLedger(warehouse, "current", "encounters")
        if not self.table.exists():
            null_update_id = F.lit(None).cast("long")
            self.table.replace(
                initial.distinct().withColumn("last_update_id", null_update_id)
            )

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates, writing only the changed rows."""
        changes = self._ledger.news_in(updates)
        if changes.size:
            upserts = changes.rows.filter("NOT is_deleted")
            self.table.upsert(
                upserts.selectExpr(*ENCOUNTERS.names, "update_id AS last_update_id"),
                key=["encounter_id"],
                removing=changes.rows.filter("is_deleted"),
            )
        self._ledger.record(changes)


class VitalsTable:
    """The vitals table, partitioned by month of ``recorded_at``."""

    def __init__(self, warehouse: Warehouse, initial: DataFrame) -> None:
        """Open the table, seeding it from ``initial`` if it does not exist."""
        self.table = warehouse.table("current_vitals", BY_RECORDED_MONTH)
        self._ledger = ChangeLedger(warehouse, "current", "vitals")
        if not self.table.exists():
            self.table.replace(initial)

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates atomically.

        Only partitions with updated or deleted readings are rewritten. Insert-only partitions
        have a new file appended.
        """
        changes = self._ledger.news_in(updates)
        if changes.size:
            candidates = self.table.read(narrow=BloomFilter(changes.rows, "vital_id"))
            months = BY_RECORDED_MONTH.values_in(
                candidates.join(changes.rows, "vital_id", "semi")
            )
            merged = apply_changes(self.table.read(months), changes.rows, "vital_id")
            self.table.append(merged, replacing=months)
        self._ledger.record(changes)


def monthly_control_totals(vitals: DataFrame) -> DataFrame:
    """Compute monthly control totals and file counts for a stored vitals table with no patches."""
    partition_col, partition_expr = BY_RECORDED_MONTH
    vitals_with_file = vitals.withColumn("file", F.input_file_name())
    return vitals_with_file.groupBy(F.expr(partition_expr).alias(partition_col)).agg(
        F.count("*").alias("readings"),
        F.count_distinct("encounter_id").alias("encounters"),
        F.count("heart_rate").alias("heart_rate_values"),
        F.count("sp_02").alias("spo2_values"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count_distinct("file").alias("files"),
    )
