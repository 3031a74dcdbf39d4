"""Data quality checks for the readmission mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayline.quality.checks import (
    Check,
    ExistsIn,
    Freshness,
    InRange,
    NotNull,
    RowCheck,
    Unique,
)
from stayline.rules import HEART_RATE_RANGE, SPO2_RANGE
from stayline.sources.scratch import materialise
from stayline.sources.tables import Table

FAILING_ROWS = "mart_failing_rows"

UNIQUE_STAY = Unique("encounter_id_unique", "encounter_id")
VALID_HEART_RATE = InRange(
    "invalid_avg_heart_rate", "avg_heart_rate_final_24h", HEART_RATE_RANGE
)
VALID_SPO2 = InRange("invalid_min_spo2", "min_spo2_final_24h", SPO2_RANGE)


def key_tests(encounters: DataFrame) -> list[RowCheck]:
    """Return not-null checks for both keys and a referential integrity check against the source."""
    return [
        NotNull("encounter_id_not_null", "encounter_id"),
        NotNull("patient_key_not_null", "patient_key"),
        ExistsIn("encounter_id_in_source", "encounter_id", encounters),
    ]


def audit_checks(encounters: DataFrame) -> list[RowCheck]:
    """Return all row-level checks: uniqueness, key integrity and valid ranges."""
    return [UNIQUE_STAY, *key_tests(encounters), VALID_HEART_RATE, VALID_SPO2]


def quality_checks(encounters: DataFrame) -> list[Check]:
    """Return the mart's freshness, completeness, range and referential integrity checks."""
    return [
        Freshness("freshness", "_loaded_at"),
        NotNull("missing_patient_key", "patient_key"),
        NotNull("missing_encounter_id", "encounter_id"),
        VALID_HEART_RATE,
        VALID_SPO2,
        ExistsIn("encounter_id_in_source", "encounter_id", encounters),
    ]


def quarantine_implausible(
    mart: DataFrame, target_table: Table, quarantine_table: Table
) -> None:
    """Publish the mart rows that pass both range checks and quarantine the rest.

    Quarantined rows keep all their columns and gain ``bad_heart_rate`` and ``bad_spo2``. Both
    tables are staged before either is published.
    """
    flags = {"bad_heart_rate": VALID_HEART_RATE.fails(), "bad_spo2": VALID_SPO2.fails()}
    flagged_df = materialise(mart.withColumns(flags))
    drafts = [
        quarantine_table.draft(flagged_df.filter("bad_heart_rate OR bad_spo2")),
        target_table.draft(
            flagged_df.filter("NOT (bad_heart_rate OR bad_spo2)").drop(*flags)
        ),
    ]
    for draft in drafts:
        draft.publish()
