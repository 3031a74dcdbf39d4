"""Incremental mart maintenance that recomputes only the patients affected by updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.times import day_number
from stayline.operators.changes import apply_changes, split_by_arrival
from stayline.operators.pruning import RowFilter, BloomFilter, build_time_range_filter
from stayline.operators.unions import union_all
from stayline.plans.cohort import select_stays
from stayline.plans.mart import (
    MART_TABLE,
    select_mart_columns,
    build_mart,
    with_features,
)
from stayline.plans.vitals import (
    final_readings,
    reading_time_bounds,
    summarise_final_vitals,
    with_stay_end,
)
from stayline.publishing.merges import ChangeSet, ChangeLedger
from stayline.rules import DEFAULT_RULES, Rules
from stayline.session import run_concurrently, run_jobs_concurrently
from stayline.sources.inputs import Sources
from stayline.sources.schemas import RECORD_IDS, SOURCES, VITALS
from stayline.sources.scratch import materialise
from stayline.sources.tables import Warehouse
from stayline.sources.versions import VersionLog

ChangesBySource = Mapping[str, ChangeSet]

_UNUSED_COLUMNS = {
    "encounters": (),
    "diagnoses": ("patient_key", "diagnosis_seq", "diagnosis_date"),
    "vitals": ("patient_key",),
}
_AGGREGATED_READING_SCHEMA = StructType(
    [VITALS[name] for name in ("vital_id", "encounter_id", "heart_rate", "sp_02")]
).toNullable()


def _used_columns(name: str) -> list[str]:
    return [
        column for column in SOURCES[name].names if column not in _UNUSED_COLUMNS[name]
    ]


class IncrementalMart:
    """A mart maintained incrementally from the three change feeds.

    The sources are never rewritten: their current state is the initial snapshot merged on read
    with a ledger of applied changes. A batch of any size filters both during the scan, and
    shuffles and writes only the affected patients' rows. Readings are loaded only for days in
    windows that may have changed. Patient or encounter is never the sole join key unless it is
    unique on both sides.

    Readings that have been aggregated into a stay's features are stored in a separate table.
    Updating or deleting any other reading removes nothing from the mart, so changed reading ids
    are looked up only in that table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        initial_sources: Sources,
        loaded_at: datetime | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Open the mart, publishing it from the initial snapshot if it does not exist."""
        self.mart = warehouse.table(MART_TABLE)
        self._spark = warehouse.spark
        self._start = initial_sources._asdict()
        self._rules = rules
        self._ledgers = {
            name: ChangeLedger(warehouse, "mart", name) for name in SOURCES
        }
        self._progress = VersionLog(warehouse.spark, warehouse.folder("mart_batches"))
        self._extents = warehouse.table("mart_reading_extents")
        self._counted = warehouse.table("mart_counted_readings")
        if not self._extents.exists():
            self._extents.replace(reading_time_bounds(initial_sources.vitals))
        if not self.mart.exists():
            self._publish_first(initial_sources, loaded_at)
        elif not self._counted.exists():
            self._adopt_published()

    def catch_up(self, feeds: Sources, cuts: Sequence[datetime]) -> None:
        """Apply the updates received before each cutoff as one batch, then apply the remainder.

        Each batch ending at a cutoff is checkpointed on completion, so a rerun resumes after it.
        """
        *closed_batches, remainder = zip(
            *(split_by_arrival(feed, cuts) for feed in feeds)
        )
        for cutoff, updates in zip(sorted(cuts), closed_batches):
            checkpoint = self._progress.latest()
            if (
                checkpoint is None
                or datetime.fromisoformat(checkpoint["received_before"]) < cutoff
            ):
                self.apply(Sources(*updates))
                self._progress.publish(checkpoint, received_before=cutoff.isoformat())
        self.apply(Sources(*remainder))

    def apply(self, updates: Sources, loaded_at: datetime | None = None) -> None:
        """Apply one batch from all three feeds to the mart atomically.

        Previously applied updates are skipped, so replaying a batch is idempotent.
        """

        def get_pending_changes(name: str) -> ChangeSet:
            return self._ledgers[name].news_in(getattr(updates, name))

        batch = dict(
            zip(SOURCES, run_concurrently(self._spark, get_pending_changes, SOURCES))
        )
        if any(changes.size for changes in batch.values()):
            upserts = select_mart_columns(self._recompute(batch), loaded_at)
            self.mart.upsert(
                upserts, ["encounter_id"], removing=batch["encounters"].rows
            )
        run_concurrently(
            self._spark, lambda name: self._ledgers[name].record(batch[name]), SOURCES
        )

    def _publish_first(self, start: Sources, loaded_at: datetime | None) -> None:
        """Build the mart from the initial snapshot and save the readings it aggregates."""

        def save_readings(readings: DataFrame) -> DataFrame:
            self._counted.replace(readings.to(_AGGREGATED_READING_SCHEMA))
            return self._counted.read()

        # Spark would infer this filter in only one of two plan branches, causing separate scans.
        encounters = start.encounters.filter("encounter_id IS NOT NULL")
        stays = select_stays(encounters, self._rules.excluded_types, by_id=True)
        final_vitals = summarise_final_vitals(
            stays,
            start.vitals,
            self._rules.lookback,
            extents=self._extents.read(),
            keep=save_readings,
        )
        self.mart.replace(
            build_mart(start, loaded_at, self._rules, final_vitals=final_vitals)
        )

    def _adopt_published(self) -> None:
        """Backfill the aggregated readings table for a mart that was published without it."""

        def read_current(name: str) -> DataFrame:
            initial = self._start[name].select(*_used_columns(name))
            return apply_changes(initial, self._ledgers[name].read(), RECORD_IDS[name])

        stays = select_stays(read_current("encounters"), self._rules.excluded_types)
        readings = final_readings(stays, read_current("vitals"), self._rules.lookback)
        self._counted.replace(readings.to(_AGGREGATED_READING_SCHEMA))

    def _recompute(self, batch: ChangesBySource) -> DataFrame:
        """Recompute all affected patients' stays, reusing vitals features for unchanged windows."""
        affected = materialise(self._touched(batch))
        encounter_filter = BloomFilter(affected, "encounter_id")
        versions = [
            *self._earlier_versions("encounters", encounter_filter),
            batch["encounters"].rows,
        ]
        patient_filter = BloomFilter(union_all(versions), "patient_key")
        encounters = self._current("encounters", batch, patient_filter)
        stays = select_stays(encounters, self._rules.excluded_types)
        stays = materialise(stays.join(affected, "encounter_id", "left"))
        has_stale_vitals = F.col("remeasure").eqNullSafe(True)

        recomputed, diagnoses = run_jobs_concurrently(
            self._spark,
            lambda: self._final_vitals(stays.filter(has_stale_vitals), batch),
            lambda: materialise(
                self._current("diagnoses", batch, BloomFilter(stays, "encounter_id"))
            ),
        )
        unchanged = stays.filter(~has_stale_vitals)
        existing = self.mart.read(narrow=BloomFilter(unchanged, "encounter_id")).select(
            *recomputed.columns
        )
        final_vitals = recomputed.unionByName(
            existing.join(unchanged, "encounter_id", "left_semi")
        )
        return with_features(stays, diagnoses, final_vitals, self._rules.horizon)

    def _touched(self, batch: ChangesBySource) -> DataFrame:
        """Return the current and previous encounter ids of changed records.

        ``remeasure`` flags those whose vitals features must be recomputed. Finding a record's
        previous encounter scans two columns of all diagnoses, or of the aggregated readings. The
        scan is skipped for feeds with no pending changes.
        """
        affected_ids = []
        for name, changes in batch.items():
            if changes.size:
                versions = [changes.rows]
                if name != "encounters":
                    versions += self._earlier_versions(
                        name, BloomFilter(changes.rows, RECORD_IDS[name])
                    )
                has_stale_vitals = F.lit(name != "diagnoses").alias("remeasure")
                affected_ids += [
                    df.select("encounter_id", has_stale_vitals) for df in versions
                ]
        per_encounter = union_all(affected_ids).groupBy("encounter_id")
        return per_encounter.agg(F.max("remeasure").alias("remeasure"))

    def _final_vitals(self, stays: DataFrame, batch: ChangesBySource) -> DataFrame:
        """Compute vitals features for the stays with the batch applied.

        An open stay's latest reading in the change feed is a lower bound on its end time. This
        prunes nearly all readings of a long-running stay, such as a placeholder. An open stay with
        no readings in the feed needs the full date range of its initial readings.
        """
        open_stay_filter = BloomFilter(
            stays.filter("discharge_date IS NULL"), "encounter_id"
        )
        feed_vitals = self._in_force(
            "vitals", batch, open_stay_filter(self._messages("vitals", batch))
        )
        end = F.col("end_of_encounter")
        time_ranges = materialise(
            with_stay_end(stays, feed_vitals)
            .join(self._extents.read(narrow=open_stay_filter), "encounter_id", "left")
            .select(
                "encounter_id",
                F.coalesce(end - self._rules.lookback, "first_reading").alias("since"),
                F.coalesce("discharge_date", F.greatest(end, "last_reading")).alias(
                    "until"
                ),
            )
            .filter("since IS NOT NULL")
        )
        in_time_range = build_time_range_filter(
            time_ranges, "since", "until", "recorded_at"
        )
        days = F.explode(F.sequence(day_number("since"), day_number("until")))
        day_filter = BloomFilter(
            time_ranges.withColumn("day", days), "encounter_id", "day"
        )

        def prune_readings(readings: DataFrame) -> DataFrame:
            candidates = readings.filter(in_time_range).withColumn(
                "day", day_number("recorded_at")
            )
            return day_filter(candidates).drop("day")

        vitals = materialise(self._current("vitals", batch, prune_readings))
        return summarise_final_vitals(
            stays, vitals, self._rules.lookback, keep=self._add_counted
        )

    def _add_counted(self, readings: DataFrame) -> DataFrame:
        """Upsert readings into the aggregated readings table and return them.

        A reassigned reading keeps its row under the previous encounter, where a rerun must find it.
        """
        readings = materialise(readings.to(_AGGREGATED_READING_SCHEMA))
        self._counted.upsert(readings, ["vital_id", "encounter_id"])
        return readings

    def _earlier_versions(self, name: str, row_filter: RowFilter) -> list[DataFrame]:
        """Return every pre-batch version of the matching records that the mart may depend on."""
        if name == "vitals":
            return [row_filter(self._counted.history())]
        return [
            row_filter(self._start[name]),
            row_filter(self._ledgers[name].history()),
        ]

    def _messages(self, name: str, batch: ChangesBySource) -> DataFrame:
        """Return a source table's applied and pending changes, including superseded ones."""
        return self._ledgers[name].history().unionByName(batch[name].rows)

    def _in_force(
        self, name: str, batch: ChangesBySource, versions: DataFrame
    ) -> DataFrame:
        """Filter record versions to those that have not been superseded or deleted.

        Versions from the initial snapshot have a null ``update_id``.
        """
        record_id = RECORD_IDS[name]
        columns = _used_columns(name)
        candidates = materialise(
            versions.filter("NOT is_deleted").select(*columns, "update_id")
        )
        updates = BloomFilter(candidates, record_id)(
            self._messages(name, batch)
        ).selectExpr(f"{record_id} AS rival_id", "update_id AS rival_update")
        superseded = f"{record_id} = rival_id AND (update_id IS NULL OR update_id < rival_update)"
        return candidates.join(updates, F.expr(superseded), "left_anti").select(
            *columns
        )

    def _current(
        self, name: str, batch: ChangesBySource, row_filter: RowFilter
    ) -> DataFrame:
        """Return matching source rows after the batch, projected to the columns the mart uses."""
        initial = self._start[name].withColumn("is_deleted", F.lit(False))
        versions = self._messages(name, batch).unionByName(
            initial, allowMissingColumns=True
        )
        return self._in_force(name, batch, row_filter(versions))
