"""Sensitivity analysis of the readmission flag under alternative definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import calendar_days_between
from stayline.operators.unions import union_labelled
from stayline.plans.cohort import anchor, is_stay, select_stays
from stayline.plans.returns import (
    follow_up_start,
    find_hot_patients,
    find_next_stay,
    explode_all_tracks,
    with_general_track,
)
from stayline.rules import DEFAULT_RULES, Rules


def _compare_to_standard(variant: str) -> Column:
    return F.expr(f"""struct(
            '{variant}' AS variant,
            count(*) AS stays,
            count({variant}) AS readmitted,
            count_if({variant} IS NOT NULL AND standard IS NULL) AS gained,
            count_if({variant} IS NULL AND standard IS NOT NULL) AS lost,
            count_if({variant} <> standard) AS days_changed)""")


def compare_rules(
    encounters: DataFrame, diagnoses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the readmissions gained, lost and re-dated under variants that each change one rule.

    ``primary_code``: an undischarged stay and its readmission must share a primary diagnosis code.
    ``no_code_test``: no shared code is required. ``elective_returns``: excluded admission types can
    count as readmissions. All variants are unioned and evaluated in a single lookup.
    """
    stays = select_stays(encounters, rules.excluded_types)
    primary_dx = diagnoses.filter("diagnosis_seq = 1")
    start_if_eligible = F.when(is_stay(rules.excluded_types), follow_up_start())
    variants = {
        "standard": explode_all_tracks(stays, diagnoses).withColumn(
            "start", follow_up_start()
        ),
        "primary_code": explode_all_tracks(stays, primary_dx).withColumn(
            "start", follow_up_start()
        ),
        "no_code_test": with_general_track(stays).withColumn("start", anchor()),
        "elective_returns": explode_all_tracks(
            encounters.distinct(), diagnoses
        ).withColumn("start", start_if_eligible),
    }
    next_stays = find_next_stay(
        union_labelled("variant", variants),
        find_hot_patients(encounters),
        listed_at=F.col("admission_date"),
        seeks_from=F.col("start"),
        by=["variant"],
    )
    next_admissions = next_stays.groupBy("encounter_id").agg(
        *(
            F.expr(f"min(found.at) FILTER (WHERE variant = '{name}') AS {name}")
            for name in variants
        )
    )
    days_to_readmission = {
        name: F.when(
            F.col(name) <= anchor() + rules.horizon,
            calendar_days_between(anchor(), name),
        )
        for name in variants
    }
    return (
        stays.join(next_admissions, "encounter_id", "left")
        .withColumns(days_to_readmission)
        .agg(F.array(*map(_compare_to_standard, variants)).alias("variants"))
        .select(F.inline("variants"))
    )
