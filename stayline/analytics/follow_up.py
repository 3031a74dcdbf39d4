"""Follow-up analyses: first readmissions, readmission chains and time to readmission."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.times import calendar_days_between, timestamp_ntz_literal
from stayline.operators.graphs import find_roots
from stayline.operators.joins import salted_join
from stayline.operators.scans import (
    following_aggregate,
    with_running_aggregates,
    cumulative_aggregate,
)
from stayline.plans.all_returns import count_returns
from stayline.plans.codes import primary_diagnosis_codes
from stayline.plans.returns import (
    find_hot_patients,
    with_first_return,
    with_next_admission,
)
from stayline.rules import DEFAULT_RULES
from stayline.sources.scratch import materialise


def get_first_readmissions(
    stays: DataFrame, diagnoses: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Return the first readmission and the total readmission count for each readmitted stay."""
    readmitted = materialise(
        with_first_return(stays, diagnoses, horizon).filter("is_readmitted")
    )
    return_encounters = stays.selectExpr(
        "encounter_id AS return_encounter_id", "encounter_type AS return_encounter_type"
    )
    return (
        salted_join(readmitted, return_encounters, ["return_encounter_id"])
        .join(count_returns(stays, diagnoses, horizon), "encounter_id")
        .select(
            "encounter_id",
            "patient_key",
            "return_encounter_id",
            "return_encounter_type",
            "return_admission_date",
            "days_to_readmission",
            "return_count",
        )
    )


def count_code_transitions(outcomes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count primary diagnosis transitions to the first readmission, with mean days elapsed."""
    primary_codes = primary_diagnosis_codes(diagnoses)
    index_stays = materialise(
        outcomes.filter("is_readmitted")
        .join(primary_codes, "encounter_id")
        .selectExpr(
            "lead_code AS index_code", "return_encounter_id", "days_to_readmission"
        )
    )
    return_codes = primary_codes.toDF("return_encounter_id", "return_code")
    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("index_code"))
    return (
        salted_join(index_stays, return_codes, ["return_encounter_id"])
        .groupBy("index_code", "return_code")
        .agg(
            F.count("*").alias("pairs"), F.avg("days_to_readmission").alias("mean_days")
        )
        .select("index_code", "return_code", "pairs", share.alias("share"), "mean_days")
    )


def build_readmission_chains(outcomes: DataFrame) -> DataFrame:
    """Return each stay's readmission chain id, position in the chain and chain size.

    A chain is a connected component of stays linked to their first readmissions, identified by its
    earliest stay. Paths can merge, and invalid dates can produce cycles.
    """
    stays = materialise(
        outcomes.select(
            "encounter_id", "patient_key", "admission_date", "return_encounter_id"
        )
    )
    edges = stays.selectExpr(
        "encounter_id AS node", "return_encounter_id AS target"
    ).dropna()
    roots = find_roots(edges).toDF("encounter_id", "root")
    stays_with_root = stays.join(roots, "encounter_id", "left").withColumn(
        "root", F.coalesce("root", "encounter_id")
    )
    ranked_stays = with_running_aggregates(
        stays_with_root,
        ["patient_key", "root"],
        ["admission_date", "encounter_id"],
        hot=find_hot_patients(stays),
        earliest=cumulative_aggregate(
            F.min, F.struct("admission_date", "encounter_id")
        ),
        position=cumulative_aggregate(F.sum, F.lit(1)),
        later=following_aggregate(F.sum, F.lit(1)),
    )
    return ranked_stays.selectExpr(
        "encounter_id",
        "patient_key",
        "earliest.encounter_id AS chain_id",
        "position",
        "position + coalesce(later, 0) AS chain_size",
    )


def estimate_survival_curve(stays: DataFrame, observed_until: datetime) -> DataFrame:
    """Estimate Kaplan-Meier readmission-free survival after discharge, per encounter type.

    A stay without a later admission is censored at ``observed_until``.
    """
    cutoff = timestamp_ntz_literal(observed_until)
    event_observed = F.col("next_admission") < cutoff
    follow_up_day = calendar_days_between(
        "discharge_date", F.least("next_admission", cutoff)
    )
    daily_counts = (
        with_next_admission(stays)
        .filter(F.col("discharge_date") < cutoff)
        .groupBy("encounter_type", follow_up_day.alias("follow_up_day"))
        .agg(
            F.count("*").alias("leaving"), F.count_if(event_observed).alias("returned")
        )
    )
    window = Window.partitionBy("encounter_type")
    at_risk = F.sum("leaving").over(window.orderBy(F.desc("follow_up_day")))
    survival = F.product(F.expr("1 - returned / at_risk")).over(
        window.orderBy("follow_up_day")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        "encounter_type",
        "follow_up_day",
        "at_risk",
        "returned",
        F.expr("leaving - returned AS censored"),
        survival.alias("survival"),
    )
