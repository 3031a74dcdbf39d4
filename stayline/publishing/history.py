"""Mart history and auditing: encounter versions, outcome changes and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import timestamp_ntz_literal
from stayline.operators.scans import (
    following_aggregate,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from stayline.operators.skew import find_hot_keys
from stayline.operators.unions import union_all
from stayline.plans.mart import build_mart
from stayline.rules import DEFAULT_RULES, Rules
from stayline.session import run_concurrently
from stayline.sources.inputs import Sources
from stayline.sources.schemas import ENCOUNTERS
from stayline.sources.scratch import materialise
from stayline.sources.tables import Warehouse


def build_encounter_history(encounters: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each encounter, with version numbers and validity periods.

    An existing row becomes the first version, with a null ``valid_from``. Updates are applied in
    arrival order; stale and no-op updates are ignored. ``valid_to`` is null for the current
    version.
    """
    hot_keys = find_hot_keys(updates, ["encounter_id"])
    order_cols = ["received_at", "update_id"]
    record_expr = (
        f"if(is_deleted, NULL, struct({', '.join(ENCOUNTERS.names)})) AS record"
    )
    events = union_all([updates, encounters]).distinct()

    # The preceding event with the highest update_id holds the state that each event applies to.
    previous = before(F.max, F.struct("update_id", "record"))
    events = events.selectExpr("encounter_id", *order_cols, record_expr)
    changes = materialise(
        with_running_aggregates(
            events, ["encounter_id"], order_cols, hot=hot_keys, found=previous
        )
        .filter(
            "coalesce(update_id > found.update_id, true) AND NOT record <=> found.record"
        )
        .drop("found")
    )
    versions = with_running_aggregates(
        changes,
        ["encounter_id"],
        order_cols,
        hot=hot_keys,
        version_no=cumulative_aggregate(F.sum, F.expr("int(record IS NOT NULL)")),
        valid_to=following_aggregate(F.min, F.col("received_at")),
    )
    return versions.filter("record IS NOT NULL").selectExpr(
        "record.*", "version_no", "received_at AS valid_from", "valid_to"
    )


def outcome_changes(old_flags: DataFrame, new_flags: DataFrame) -> DataFrame:
    """Return stays whose readmission outcome differs between two sets of flags or two marts."""

    def select_outcome(flags: DataFrame, prefix: str) -> DataFrame:
        return flags.selectExpr(
            "encounter_id",
            f"is_readmitted AS {prefix}",
            f"days_to_readmission AS {prefix}_days",
        )

    return (
        select_outcome(old_flags, "old")
        .join(select_outcome(new_flags, "new"), "encounter_id", "full")
        .selectExpr(
            "encounter_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN new AND NOT old THEN 'flagged'
                    WHEN old AND NOT new THEN 'unflagged'
                    WHEN old_days <> new_days THEN 'days_changed' END AS change""",
            "old_days",
            "new_days",
        )
        .filter("change IS NOT NULL")
    )


def snapshot_sources(sources: Sources, cutoff: datetime) -> Sources:
    """Return source rows dated before ``cutoff``, nulling discharge dates at or after it."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    discharge = F.col("discharge_date")
    admitted = sources.encounters.filter(F.col("admission_date") < cutoff_ts)
    return Sources(
        admitted.withColumn("discharge_date", F.when(discharge < cutoff_ts, discharge)),
        sources.diagnoses.filter(F.col("diagnosis_date") < cutoff_ts),
        sources.vitals.filter(F.col("recorded_at") < cutoff_ts),
    )


def backfill_snapshots(
    sources: Sources,
    warehouse: Warehouse,
    days: Iterable[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a mart snapshot as of the start of each day and return the union of the snapshots.

    Each snapshot is published atomically to its own directory. Existing snapshots are not rebuilt.
    """

    def get_or_create_snapshot(day: date) -> DataFrame:
        table = warehouse.table(f"mart_snapshot_{day:%Y_%m_%d}")
        if not table.exists():
            mart = build_mart(
                snapshot_sources(sources, datetime.combine(day, time())), rules=rules
            )
            table.replace(
                mart.select(F.lit(day).alias("snapshot_date"), "*").drop("_loaded_at")
            )
        return table.read()

    return union_all(
        run_concurrently(warehouse.spark, get_or_create_snapshot, sorted(set(days)))
    )
