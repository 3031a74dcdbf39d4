"""Scenario coverage: check that a dataset exercises every branch of the mart's logic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.unions import union_labelled
from stayline.plans.all_returns import count_returns
from stayline.plans.codes import with_code_set
from stayline.plans.cohort import anchor, is_stay, select_stays
from stayline.plans.returns import find_hot_patients, find_next_stay, with_general_track
from stayline.plans.vitals import reading_time_bounds, readings_before
from stayline.rules import DEFAULT_RULES, Rules
from stayline.sources.inputs import Sources
from stayline.sources.scratch import materialise

EXCLUDED_SCENARIO = 5
STAY_SCENARIOS = {
    1: "discharged AND return_count > 0",
    2: "return_count = 0 AND comes_back_too_late",
    3: "NOT discharged AND return_count > 0",
    4: "NOT discharged AND return_count = 0 AND comes_back_in_time",
    6: "return_count > 1",
    7: "size(codes) > 1",
    8: "has_final_reading AND has_other_reading",
    9: "NOT discharged AND last_reading IS NULL",
}


def _next_admissions(stays: DataFrame, rules: Rules) -> DataFrame:
    """Find the next admission after each stay's anchor, regardless of diagnosis codes.

    ``comes_back_too_late`` flags stays followed by an admission beyond the readmission horizon.
    """
    tracks = with_general_track(stays).withColumn(
        "late", F.explode(F.lit([False, True]))
    )
    search_start = F.when(F.col("late"), anchor() + rules.horizon).otherwise(anchor())
    next_stays = find_next_stay(
        tracks,
        find_hot_patients(stays),
        F.col("admission_date"),
        search_start,
        by=["late"],
    )
    return next_stays.groupBy("encounter_id").agg(
        F.min("found.at").alias("next_admission"),
        F.max("late").alias("comes_back_too_late"),
    )


def _build_stay_facts(sources: Sources, rules: Rules) -> DataFrame:
    stays = materialise(select_stays(sources.encounters, rules.excluded_types))
    stays_with_end_time = materialise(
        stays.join(
            reading_time_bounds(sources.vitals), "encounter_id", "left"
        ).withColumn("ends_at", F.coalesce("discharge_date", "last_reading"))
    )
    end_times = stays_with_end_time.select("encounter_id", "ends_at")
    reading_flags = readings_before(
        end_times, "ends_at", sources.vitals, rules.lookback
    ).select("encounter_id", F.lit(True).alias("has_final_reading"))
    has_reading_before_window = (
        F.col("first_reading") < F.col("ends_at") - rules.lookback
    )
    fact_columns = {
        "discharged": F.col("discharge_date").isNotNull(),
        "return_count": F.zeroifnull("return_count"),
        "comes_back_in_time": F.col("next_admission") <= anchor() + rules.horizon,
        "has_other_reading": has_reading_before_window
        | (F.col("last_reading") > F.col("ends_at")),
    }
    return (
        with_code_set(stays_with_end_time, sources.diagnoses)
        .join(
            count_returns(stays, sources.diagnoses, rules.horizon),
            "encounter_id",
            "left",
        )
        .join(_next_admissions(stays, rules), "encounter_id", "left")
        .join(reading_flags.distinct(), "encounter_id", "left")
        .withColumns(fact_columns)
    )


def scenario_counts(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the encounters matching each of the nine scenarios, with the lowest ID as an example.

    The scenarios are a readmission after discharge (1), an admission beyond the horizon (2), an
    undischarged stay with a readmission (3) or with a later visit that shares no diagnosis code
    (4), an excluded admission (5), multiple readmissions (6), multiple codes (7), readings both
    inside and outside the final window (8), and an undischarged stay without readings (9). An
    encounter can match more than one scenario.
    """
    cases_sql = ", ".join(
        f"if({condition}, {n}L, NULL)" for n, condition in STAY_SCENARIOS.items()
    )
    stay_matches = _build_stay_facts(sources, rules).selectExpr(
        f"explode(array_compact(array({cases_sql}))) AS scenario_no", "encounter_id"
    )
    excluded = sources.encounters.filter(~is_stay(rules.excluded_types)).select(
        "encounter_id"
    )
    excluded_matches = union_labelled(
        "scenario_no", {EXCLUDED_SCENARIO: excluded.distinct()}, "bigint"
    )
    all_scenarios = stay_matches.sparkSession.range(1, max(STAY_SCENARIOS) + 1).toDF(
        "scenario_no"
    )
    return (
        stay_matches.unionByName(excluded_matches)
        .unionByName(all_scenarios, allowMissingColumns=True)
        .groupBy("scenario_no")
        .agg(
            F.count("encounter_id").alias("encounters"),
            F.min("encounter_id").alias("example_encounter_id"),
        )
        .withColumn("covered", F.col("encounters") > 0)
    )
