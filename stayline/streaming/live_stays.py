"""Streaming jobs that maintain readmission alerts, the follow-up watchlist and the mart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.functions.times import truncate_to_month, timestamp_ntz_literal
from stayline.operators.changes import apply_changes
from stayline.operators.pruning import BloomFilter
from stayline.operators.unions import union_all, union_labelled
from stayline.plans.codes import with_code_set
from stayline.plans.cohort import anchor, select_stays
from stayline.plans.returns import match_returns_to_index_stays, with_next_admission
from stayline.publishing.merges import ChangeLedger
from stayline.publishing.upkeep import IncrementalMart
from stayline.rules import DEFAULT_RULES, Rules
from stayline.sources.inputs import Sources
from stayline.sources.schemas import ENCOUNTERS
from stayline.sources.scratch import materialise
from stayline.sources.tables import BatchId, Partitioning, Table, Warehouse
from stayline.streaming.runner import run_stream


def _month_range(start: Column, end: Column) -> Column:
    return F.sequence(
        truncate_to_month(start), truncate_to_month(end), F.expr("INTERVAL 1 MONTH")
    )


def raise_alerts(
    encounters: DataFrame,
    diagnoses: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: timedelta | None = None,
) -> Table:
    """Maintain one alert per readmission, even if its index stay arrives later.

    Each stay is stored with its diagnosis codes in the partitions for its admission and anchor
    months. A batch reads only its own patients, from the months within one horizon of its stays.
    """
    stays_table = warehouse.table("arrived_stays", Partitioning("listed_in", "month"))
    stays_table.create(
        StructType(
            [*ENCOUNTERS, *StructType.fromDDL("codes array<string>, month date")]
        )
    )
    alerts_table = warehouse.table("readmission_alerts")
    if not alerts_table.exists():
        alerts_table.create(match_returns_to_index_stays(stays_table.read()).schema)
    admission = F.col("admission_date")
    partition_months = F.array_distinct(
        F.array(truncate_to_month(admission), truncate_to_month(anchor()))
    )
    lookup_months = F.array_union(
        _month_range(admission - rules.horizon, admission),
        _month_range(anchor(), anchor() + rules.horizon),
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        id_range = batch_df.agg(F.min("encounter_id"), F.max("encounter_id")).first()
        in_range_df = diagnoses.filter(F.col("encounter_id").between(*id_range))
        batch_diagnoses_df = BloomFilter(batch_df, "encounter_id")(in_range_df)
        stays_df = select_stays(batch_df, rules.excluded_types)
        new_stays_df = materialise(with_code_set(stays_df, batch_diagnoses_df))
        stays_table.append(
            new_stays_df.withColumn("month", F.explode(partition_months)), batch
        )

        keys_df = new_stays_df.select(
            "patient_key", F.explode(lookup_months).alias("month")
        )
        candidates_df = stays_table.read(
            stays_table.partitioning.values_in(keys_df),
            BloomFilter(keys_df, *keys_df.columns),
        )
        matched_df = match_returns_to_index_stays(
            materialise(candidates_df.drop("month").distinct()), rules.horizon
        )
        # Only alerts that reference a new stay can have changed, and only for those have all
        # candidate stays been read.
        changed_df = (
            matched_df.withColumn(
                "named", F.explode(F.array("encounter_id", "index_encounter_id"))
            )
            .join(
                new_stays_df.selectExpr("encounter_id AS named"), "named", "left_semi"
            )
            .drop("named")
        )
        alerts_table.upsert(changed_df.distinct(), ["encounter_id"], batch=batch)

    run_stream(
        encounters, warehouse, "readmission_alerts", process_batch, trigger_interval
    )
    return alerts_table


def watchlist(
    encounters: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stays discharged less than one horizon before ``as_of`` with no readmission by then."""
    start = timestamp_ntz_literal(as_of - rules.horizon)
    end = timestamp_ntz_literal(as_of)
    recently_admitted = (F.col("admission_date") > start) & (
        F.col("admission_date") <= end
    )
    recently_discharged = (F.col("discharge_date") > start) & (
        F.col("discharge_date") <= end
    )
    recent_df = select_stays(
        encounters.filter(recently_admitted | recently_discharged), rules.excluded_types
    )
    is_readmitted = (F.col("next_admission") <= end).eqNullSafe(True)
    return (
        with_next_admission(materialise(recent_df))
        .filter(recently_discharged & ~is_readmitted)
        .select("encounter_id", "patient_key", "discharge_date")
        .withColumn("watch_until", F.col("discharge_date") + rules.horizon)
    )


def maintain_watchlist(
    encounters: DataFrame,
    updates: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> Table:
    """Refresh the stored ``watchlist`` for ``as_of`` and apply the available updates.

    Each run first rebuilds the watchlist, dropping expired stays, and stores the encounters from
    the last horizon. Each batch then recomputes its patients from those encounters alone, so a
    stay is restored if its readmission is deleted.
    """
    ledger = ChangeLedger(warehouse, "watchlist", "encounters")
    recent_table = warehouse.table("recent_encounters")
    watchlist_table = warehouse.table("follow_up_watchlist")
    is_recent = F.greatest("admission_date", "discharge_date") > timestamp_ntz_literal(
        as_of - rules.horizon
    )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        changes = ledger.news_in(batch_df)
        if not changes.size:
            return
        existing_df = recent_table.read(
            narrow=BloomFilter(changes.rows, "encounter_id")
        )
        patient_filter = BloomFilter(
            union_all([existing_df, changes.rows]), "patient_key"
        )
        upserts_df = changes.rows.filter(is_recent & ~F.col("is_deleted")).select(
            *ENCOUNTERS.names
        )
        recent_table.upsert(upserts_df, ["encounter_id"], removing=changes.rows)
        watchlist_table.upsert(
            watchlist(recent_table.read(narrow=patient_filter), as_of, rules),
            key=["encounter_id"],
            removing=watchlist_table.read(narrow=patient_filter),
        )
        ledger.record(changes)

    current_df = apply_changes(
        encounters.select(*ENCOUNTERS.names), ledger.read(), "encounter_id"
    )
    recent_table.replace(current_df.filter(is_recent))
    watchlist_table.replace(watchlist(recent_table.read(), as_of, rules))
    run_stream(updates, warehouse, "watchlist", process_batch)
    return watchlist_table


def maintain_mart(
    initial_sources: Sources,
    feeds: Sources,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    trigger_interval: timedelta | None = None,
) -> Table:
    """Incrementally update the published mart from the three update streams.

    The streams run as one query, so the mart has a single writer and commits each batch atomically.
    """
    incremental_mart = IncrementalMart(warehouse, initial_sources, rules=rules)
    streams = feeds._asdict()

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        batch_df = materialise(batch_df)
        updates = (
            batch_df.filter(F.col("source_table") == name).select(*stream.columns)
            for name, stream in streams.items()
        )
        incremental_mart.apply(Sources(*updates))

    run_stream(
        union_labelled("source_table", streams),
        warehouse,
        "mart",
        process_batch,
        trigger_interval,
    )
    return incremental_mart.mart
