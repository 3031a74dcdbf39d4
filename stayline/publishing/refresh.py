"""Full builds and refreshes of the published mart, enforcing one row per stay."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.joins import lookup_join
from stayline.plans.cohort import is_stay, deduplicate_encounters
from stayline.plans.mart import MART_TABLE, build_mart
from stayline.quality.keys import find_duplicate_encounters
from stayline.quality.mart_checks import UNIQUE_STAY
from stayline.rules import DEFAULT_RULES, Rules
from stayline.session import run_jobs_concurrently
from stayline.sources.inputs import Sources
from stayline.sources.scratch import materialise
from stayline.sources.tables import StagedWrite, Table, Warehouse

logger = logging.getLogger(__name__)

ID_REPORT = "encounter_id_report"
ENCOUNTER_QUARANTINE = "encounter_quarantine"


class GrainViolationError(Exception):
    """Raised when a newly built mart contains a duplicate stay. The mart is not published."""


class PublishedMart(NamedTuple):
    """The published rows, the count of duplicate stay rows dropped, and all duplicate ids."""

    rows: DataFrame
    repeated_encounter_rows: int
    repeated_ids: DataFrame


def publish_mart(
    sources: Sources,
    target: Table,
    loaded_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> PublishedMart:
    """Build the mart and overwrite the target, for either an initial build or a full refresh.

    Identical encounter rows are deduplicated. Ids with conflicting records are excluded both as
    stays and as readmissions. The new mart is staged, checked for uniqueness and then published
    atomically, so a scheduler can safely rerun this or retry it after a failure.
    """

    def stage_mart() -> StagedWrite:
        deduplicated = sources._replace(
            encounters=deduplicate_encounters(sources.encounters)
        )
        staged = target.draft(build_mart(deduplicated, loaded_at, rules))
        duplicate = UNIQUE_STAY.repeated_values(staged.rows).first()
        if duplicate:
            raise GrainViolationError(
                f"The new mart holds {duplicate.encounter_id} more than once"
            )
        return staged

    def audit_ids() -> tuple[DataFrame, int, int]:
        duplicates = materialise(find_duplicate_encounters(sources.encounters))
        is_merged = F.col("action") == "merged"
        extra_rows = F.when(
            is_merged & is_stay(rules.excluded_types), F.col("records") - 1
        )
        return (
            duplicates,
            *duplicates.agg(
                F.zeroifnull(F.sum(extra_rows)), F.count_if(~is_merged)
            ).first(),
        )

    staged, (duplicates, dropped, excluded) = run_jobs_concurrently(
        target.spark, stage_mart, audit_ids
    )
    staged.publish()
    logger.log(
        logging.WARNING if dropped or excluded else logging.INFO,
        "Published %s; dropped %d repeated encounter rows and excluded %d conflicting ids",
        target.path,
        dropped,
        excluded,
    )
    return PublishedMart(staged.rows, dropped, duplicates.drop("admission_type"))


def refresh_mart(
    sources: Sources,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> PublishedMart:
    """Run ``publish_mart``, write the duplicate id report and quarantine conflicting records."""
    mart = publish_mart(sources, warehouse.table(MART_TABLE), loaded_at, rules)
    conflicting_ids = mart.repeated_ids.filter("action = 'excluded'").select(
        "encounter_id"
    )
    quarantined = lookup_join(
        sources.encounters, conflicting_ids, ["encounter_id"], "left_semi"
    )
    report, _ = run_jobs_concurrently(
        warehouse.spark,
        lambda: warehouse.store(ID_REPORT, mart.repeated_ids),
        lambda: warehouse.store(ENCOUNTER_QUARANTINE, quarantined),
    )
    return mart._replace(repeated_ids=report)
