"""Readmission rates. ``outcomes`` are stays with the columns that ``with_first_return`` adds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.statistics import wilson_interval
from stayline.functions.times import (
    DAY,
    calendar_days_between,
    truncate_to_month,
    timestamp_ntz_literal,
)
from stayline.plans.codes import with_code_set, with_diagnosis_count
from stayline.plans.cohort import anchor
from stayline.plans.returns import with_first_return
from stayline.sources.scratch import materialise

# Columns that define a case-mix stratum.
CASE_MIX = ["admission_type", "encounter_type", "dx_count"]


def stay_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``stays`` and ``readmitted`` counts."""
    return [
        F.count("*").alias("stays"),
        F.count_if("is_readmitted").alias("readmitted"),
    ]


def build_rate_cube(outcomes: DataFrame) -> DataFrame:
    """Cube rates by month, admission type and encounter type. Subtotals have null dimensions."""
    return (
        outcomes.withColumn("admission_month", truncate_to_month("admission_date"))
        .cube("admission_month", "admission_type", "encounter_type")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("patient_key").alias("patients"),
            F.count_if("is_readmitted").alias("readmitted"),
            F.expr("count_if(is_readmitted) / count(*) AS rate"),
            F.avg("days_to_readmission").alias("mean_days"),
        )
    )


def rolling_rate(outcomes: DataFrame, days: int = 90) -> DataFrame:
    """Compute stay counts by anchor date and the trailing-window rate for every calendar day."""
    daily = materialise(
        outcomes.groupBy(F.to_date(anchor()).alias("day")).agg(*stay_count_aggregates())
    )
    date_spine = daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(
        F.explode("days").alias("anchor_day")
    )
    # Explode each day's counts into every trailing window that includes that day.
    trailing = daily.withColumn(
        "age", F.expr(f"explode(sequence(0, {days - 1}))")
    ).withColumn("anchor_day", F.date_add("day", "age"))
    count_cols = ("stays", "readmitted")
    return (
        date_spine.join(trailing, "anchor_day", "left")
        .groupBy("anchor_day")
        .agg(
            *(F.expr(f"sum(if(age = 0, {name}, 0)) AS {name}") for name in count_cols),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}_{days}d")
                for name in count_cols
            ),
        )
        .withColumn(
            f"rate_{days}d", F.try_divide(f"readmitted_{days}d", f"stays_{days}d")
        )
    )


def rates_by_code(outcomes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute each code's rate, 95% Wilson interval and rate ratio against stays without it."""
    # Every stay also counts under a null code, which gives the overall totals in the same pass.
    counts = materialise(
        with_code_set(outcomes, diagnoses)
        .withColumn("diagnosis_code", F.expr("explode(array_append(codes, NULL))"))
        .groupBy("diagnosis_code")
        .agg(*stay_count_aggregates())
    )
    totals = counts.filter("diagnosis_code IS NULL").select(
        F.struct("stays", "readmitted")
    )
    rate = F.expr("readmitted / stays")
    rate_without_code = F.expr(
        "try_divide(overall.readmitted - readmitted, overall.stays - stays)"
    )
    ci_lower, ci_upper = wilson_interval(F.col("readmitted"), F.col("stays"))
    return (
        counts.filter("diagnosis_code IS NOT NULL")
        .withColumn("overall", totals.scalar())
        .select(
            *counts.columns,
            rate.alias("rate"),
            ci_lower.alias("rate_low"),
            ci_upper.alias("rate_high"),
            F.try_divide(rate, rate_without_code).alias("rate_ratio"),
        )
    )


def rates_by_horizon(
    stays: DataFrame,
    diagnoses: DataFrame,
    horizon_days: Sequence[int],
    observed_until: datetime,
) -> DataFrame:
    """Compute rates per admission type and horizon, for all stays and those with full follow-up.

    The first readmission within the longest horizon determines the outcome for all shorter
    horizons, so it is only looked up once.
    """
    outcomes = with_first_return(stays, diagnoses, max(horizon_days) * DAY)
    horizons = F.explode(F.lit(sorted(set(horizon_days))).cast("array<bigint>"))
    horizon_end = anchor() + F.lit(DAY) * F.col("horizon_days")
    is_readmitted = F.col("return_admission_date") <= horizon_end
    has_full_follow_up = horizon_end <= timestamp_ntz_literal(observed_until)
    return (
        outcomes.withColumn("horizon_days", horizons)
        .groupBy("admission_type", "horizon_days")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(is_readmitted).alias("readmitted"),
            (F.count_if(is_readmitted) / F.count("*")).alias("rate"),
            F.count_if(has_full_follow_up).alias("mature_stays"),
            F.count_if(has_full_follow_up & is_readmitted).alias("mature_readmitted"),
        )
        .withColumn("mature_rate", F.try_divide("mature_readmitted", "mature_stays"))
    )


def compare_observed_to_expected(
    outcomes: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compare monthly readmissions with those expected at each case-mix stratum's overall rate."""
    monthly_stratum_counts = (
        with_diagnosis_count(outcomes, diagnoses)
        .groupBy(
            truncate_to_month("admission_date").alias("admission_month"), *CASE_MIX
        )
        .agg(*stay_count_aggregates())
    )
    stratum_window = Window.partitionBy(*CASE_MIX)
    stratum_rate = F.sum("readmitted").over(stratum_window) / F.sum("stays").over(
        stratum_window
    )
    return (
        monthly_stratum_counts.withColumn("expected", F.col("stays") * stratum_rate)
        .groupBy("admission_month")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("readmitted").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )


def rank_top_readmitted_patients(outcomes: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each year's ``top_n`` patients, ranked by readmitted stays and then total stays."""
    nights = F.greatest(
        calendar_days_between("admission_date", "discharge_date"), F.lit(0)
    )
    year = F.year("admission_date").cast("long").alias("admission_year")
    rank_window = Window.partitionBy("admission_year").orderBy(
        F.desc("readmitted"), F.desc("stays"), "patient_key"
    )
    # Spark pushes the row_number limit down into each task before shuffling by year.
    return (
        outcomes.groupBy(year, "patient_key")
        .agg(*stay_count_aggregates(), F.sum(nights).alias("hospital_days"))
        .filter("readmitted > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("place", F.col("place").cast("long"))
        .select(
            "admission_year",
            "place",
            "patient_key",
            "stays",
            "readmitted",
            "hospital_days",
        )
    )
