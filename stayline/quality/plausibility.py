"""Audits for out-of-range vital signs and inconsistent timestamps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.operators.joins import salted_join
from stayline.operators.scans import aggregate_as_of, before
from stayline.plans.returns import find_hot_patients
from stayline.plans.vitals import final_readings, vitals_statistics
from stayline.quality.mart_checks import VALID_HEART_RATE, VALID_SPO2
from stayline.rules import DEFAULT_RULES, HEART_RATE_RANGE, SPO2_RANGE


def is_implausible_reading() -> Column:
    """Return a predicate for raw readings whose heart rate or SpO2 is out of range."""
    return HEART_RATE_RANGE.violated_by("heart_rate") | SPO2_RANGE.violated_by("sp_02")


def audit_raw_readings(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Return the stays with at least one out-of-range reading.

    ``hidden`` flags stays that have such a reading in the final window but still pass the mart's
    range checks, which only test the window's mean and minimum.
    """
    violation_counts = (
        vitals.filter(is_implausible_reading())
        .groupBy("encounter_id")
        .agg(
            F.count_if(HEART_RATE_RANGE.violated_by("heart_rate")).alias(
                "bad_heart_rates"
            ),
            F.count_if(SPO2_RANGE.violated_by("sp_02")).alias("bad_spo2s"),
        )
    )
    flagged_stays = stays.join(violation_counts, "encounter_id")
    final_window_stats = (
        final_readings(flagged_stays, vitals, lookback)
        .groupBy("encounter_id")
        .agg(
            F.count_if(is_implausible_reading()).alias("bad_in_window"),
            *vitals_statistics("_final_24h"),
        )
    )
    fails_range_check = VALID_HEART_RATE.fails() | VALID_SPO2.fails()
    return (
        flagged_stays.join(final_window_stats, "encounter_id", "left")
        .fillna({"bad_in_window": 0})
        .withColumn("hidden", (F.col("bad_in_window") > 0) & ~fails_range_check)
        .select(*violation_counts.columns, "bad_in_window", "hidden")
    )


def find_timeline_inconsistencies(
    encounters: DataFrame, vitals: DataFrame
) -> DataFrame:
    """Find encounters with inconsistent timestamps.

    An encounter is reported if it ends before it starts, starts during another visit by the same
    patient, or has readings before admission or after discharge.
    """
    visits = encounters.select(
        "encounter_id", "patient_key", "admission_date", "discharge_date"
    ).distinct()

    # Count active visits at each admission as a running sum: +1 per admission, -1 per discharge.
    has_duration = "coalesce(admission_date < discharge_date, false)"
    visit_events = visits.filter(has_duration).selectExpr(
        "patient_key",
        "stack(2, admission_date, 1, discharge_date, -1) AS (admission_date, change)",
    )
    active_visit_counts = aggregate_as_of(
        visits,
        visit_events,
        ["patient_key"],
        "admission_date",
        hot=find_hot_patients(encounters),
        under_way=before(F.sum, F.col("change")),
    )

    out_of_bounds_counts = (
        salted_join(
            vitals.select("encounter_id", "recorded_at"), visits, ["encounter_id"]
        )
        .filter("recorded_at < admission_date OR recorded_at > discharge_date")
        .groupBy("encounter_id")
        .agg(
            F.expr("count_if(recorded_at < admission_date) AS readings_before"),
            F.expr("count_if(recorded_at > discharge_date) AS readings_after"),
        )
    )
    return (
        active_visit_counts.join(out_of_bounds_counts, "encounter_id", "left")
        .selectExpr(
            "encounter_id",
            "coalesce(discharge_date < admission_date, false) AS ends_before_start",
            f"coalesce(under_way, 0) - int({has_duration}) AS starts_inside_others",
            "coalesce(readings_before, 0) AS readings_before",
            "coalesce(readings_after, 0) AS readings_after",
        )
        .filter(
            "ends_before_start OR starts_inside_others + readings_before + readings_after > 0"
        )
    )
