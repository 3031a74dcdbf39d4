"""The canonical definition of the readmission mart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from stayline.functions.times import instant, utc_now
from stayline.plans.codes import with_count_and_codes
from stayline.plans.cohort import select_stays
from stayline.plans.returns import with_outcome
from stayline.plans.vitals import summarise_final_vitals
from stayline.rules import DEFAULT_RULES, Rules
from stayline.sources.inputs import Sources
from stayline.sources.schemas import MART

MART_TABLE = "readmission_mart"


def with_features(
    stays: DataFrame, diagnoses: DataFrame, final_vitals: DataFrame, horizon: timedelta
) -> DataFrame:
    """Add each stay's first return, diagnosis count and vitals features.

    All three have at most one row per stay, so the joins cannot fan out.
    """
    stays_with_codes = with_count_and_codes(stays, diagnoses)
    outcomes = with_outcome(stays, stays_with_codes, horizon, carried=["dx_count"])
    return outcomes.join(final_vitals, "encounter_id", "left")


def enrich_stays(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    *,
    final_vitals: DataFrame | None = None,
) -> DataFrame:
    """Return every stay with all its encounter columns, its first return and its features.

    Pass ``final_vitals`` to reuse a precomputed vitals summary.
    """
    stays = select_stays(sources.encounters, rules.excluded_types, by_id=True)
    if final_vitals is None:
        final_vitals = summarise_final_vitals(stays, sources.vitals, rules.lookback)
    return with_features(stays, sources.diagnoses, final_vitals, rules.horizon)


def select_mart_columns(
    enriched_stays: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Project enriched stays to the mart columns, adding the load timestamp (default: now)."""
    return enriched_stays.withColumn(
        "_loaded_at", instant(loaded_at or utc_now())
    ).select(*MART.names)


def build_mart(
    sources: Sources,
    loaded_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    final_vitals: DataFrame | None = None,
) -> DataFrame:
    """Build the mart: one row per stay with its readmission outcome and features."""
    return select_mart_columns(
        enrich_stays(sources, rules, final_vitals=final_vitals), loaded_at
    )
