"""Readmission study tables: attrition, baseline characteristics, deciles and matched controls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.analytics.rates import CASE_MIX
from stayline.functions.times import hours_between, timestamp_ntz_literal
from stayline.operators.joins import salted_join
from stayline.operators.percentiles import rank_histogram
from stayline.operators.scans import following_aggregate, aggregate_as_of, before
from stayline.operators.skew import find_hot_keys
from stayline.plans.codes import with_diagnosis_count
from stayline.plans.cohort import is_stay
from stayline.plans.vitals import readings_before
from stayline.rules import DEFAULT_RULES, Rules
from stayline.sources.inputs import Sources
from stayline.sources.schemas import FEATURES, LEVEL_FEATURES
from stayline.sources.scratch import materialise


def compute_cohort_attrition(
    sources: Sources, observed_until: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the encounters and patients remaining after each of six cohort inclusion criteria.

    The criteria, in order: distinct encounter, eligible stay, valid discharge date, full follow-up,
    at least one diagnosis, and a non-null vital sign in the lookback window before discharge.
    """
    encounters = sources.encounters.distinct()
    non_null_vitals = sources.vitals.filter(
        "heart_rate IS NOT NULL OR sp_02 IS NOT NULL"
    )
    discharges = encounters.select("encounter_id", "discharge_date")
    reading_counts = (
        readings_before(discharges, "discharge_date", non_null_vitals, rules.lookback)
        .groupBy("encounter_id")
        .agg(F.count("*").alias("final_readings"))
    )
    inclusion_criteria = [
        F.lit(True),
        is_stay(rules.excluded_types),
        F.expr("discharge_date >= admission_date"),
        F.col("discharge_date") + rules.horizon
        <= timestamp_ntz_literal(observed_until),
        F.expr("dx_count > 0"),
        F.expr("final_readings > 0"),
    ]
    steps_passed = F.lit(0)
    for condition in reversed(inclusion_criteria):
        steps_passed = F.when(condition, steps_passed + 1).otherwise(0)

    step_numbers = range(1, len(inclusion_criteria) + 1)
    per_patient = (
        with_diagnosis_count(encounters, sources.diagnoses)
        .join(reading_counts, "encounter_id", "left")
        .withColumn("steps_passed", steps_passed)
        .groupBy("patient_key")
        .agg(
            *(F.expr(f"count_if(steps_passed >= {n}) AS kept{n}") for n in step_numbers)
        )
    )
    step_totals = (
        F.expr(f"""struct(
                {n}L AS step_no,
                coalesce(sum(kept{n}), 0) AS kept,
                count_if(kept{n} > 0) AS patients,
                coalesce(sum(kept{max(n - 1, 1)} - kept{n}), 0) AS dropped)""")
        for n in step_numbers
    )
    return per_patient.agg(F.array(*step_totals).alias("steps")).select(
        F.inline("steps")
    )


def compute_standardised_differences(
    mart: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarise each feature by readmission status, with the standardised mean difference."""

    def build_stats_sql(feature: str, group: str, predicate: str) -> str:
        value = f"if({predicate}, {feature}, NULL)"
        is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
        return f"""
            count({value}) AS n_{group},
            avg({value}) AS mean_{group},
            if({is_constant}, 0D, stddev_samp({value})) AS sd_{group}"""

    feature_stats = (
        F.expr(f"""struct('{name}' AS feature,
                {build_stats_sql(name, "readmitted", "is_readmitted")},
                {build_stats_sql(name, "other", "NOT is_readmitted")})""")
        for name in features
    )
    pooled_sd = F.expr(
        "sqrt((sd_readmitted * sd_readmitted + sd_other * sd_other) / 2)"
    )
    return (
        mart.agg(F.array(*feature_stats).alias("features"))
        .select(F.inline("features"))
        .withColumn(
            "std_difference",
            F.try_divide(F.expr("mean_readmitted - mean_other"), pooled_sd),
        )
    )


def decile_rates(
    mart: DataFrame, features: Sequence[str] = LEVEL_FEATURES
) -> DataFrame:
    """Compute the rate by exact decile of each feature. Ties share a decile; nulls get decile 0."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    histogram = materialise(
        mart.selectExpr(
            "is_readmitted", f"stack({len(features)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("feature", "value")
        .agg(
            F.count("value").alias("frequency"),
            F.count("*").alias("stays"),
            F.count_if("is_readmitted").alias("readmitted"),
        )
    )
    return (
        rank_histogram(histogram, ["feature"], slice_by=F.rint("value"))
        .groupBy(
            "feature",
            F.expr("if(value IS NULL, 0, 1 + 10 * smaller div total) AS decile"),
        )
        .agg(
            F.sum("stays").alias("stays"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("readmitted").alias("readmitted"),
        )
        .withColumn("rate", F.expr("readmitted / stays"))
    )


def match_controls(outcomes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Match each readmitted stay to the nearest control by admission time in its case-mix stratum.

    Controls are stays of patients who were never readmitted, matched with replacement. An as-of
    lookup finds the preceding and following control for each case, avoiding a many-to-many join.
    """
    stays = materialise(
        with_diagnosis_count(outcomes, diagnoses).select(
            "encounter_id", "patient_key", "admission_date", "is_readmitted", *CASE_MIX
        )
    )
    cases = stays.filter("is_readmitted")
    controls = (
        salted_join(
            stays, cases.select("patient_key").distinct(), ["patient_key"], "left_anti"
        )
        .groupBy(*CASE_MIX, "admission_date")
        .agg(F.min("encounter_id").alias("encounter_id"))
    )
    control_struct = F.struct("admission_date", "encounter_id")
    cases_with_candidates = aggregate_as_of(
        cases,
        controls,
        CASE_MIX,
        "admission_date",
        hot=find_hot_keys(stays, CASE_MIX),
        earlier=before(F.max, control_struct),
        later=following_aggregate(F.min, control_struct),
    )

    def build_candidate(side: str) -> Column:
        hours = F.abs(hours_between("admission_date", f"{side}.admission_date"))
        return F.when(
            hours.isNotNull(), F.struct(hours.alias("hours"), f"{side}.encounter_id")
        )

    nearest_control = F.least(build_candidate("earlier"), build_candidate("later"))
    return cases_with_candidates.select(
        F.col("encounter_id").alias("case_encounter_id"),
        nearest_control["encounter_id"].alias("control_encounter_id"),
        nearest_control["hours"].alias("hours_apart"),
    )
