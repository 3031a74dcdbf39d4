"""Hospital utilization metrics: patient history, length of stay, care episodes and occupancy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import (
    DAY,
    MICROSECOND,
    hours_between,
    calendar_days_between,
)
from stayline.operators.percentiles import interpolated_percentile, rank_histogram
from stayline.operators.scans import (
    following_aggregate,
    aggregate_as_of,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from stayline.operators.unions import union_all
from stayline.plans.codes import with_code_set
from stayline.plans.returns import find_hot_patients, with_next_admission
from stayline.rules import DEFAULT_RULES
from stayline.sources.scratch import materialise


def build_patient_history(
    stays: DataFrame,
    diagnoses: DataFrame,
    lookback_days: Sequence[int] = (30, 180, 365),
) -> DataFrame:
    """Build point-in-time history features for each admission, using only strictly earlier stays.

    Admissions, discharges and first occurrences of each code are unioned into one event timeline
    per patient. A lookback count is the difference between the running counts at the window bounds.
    """
    known_from = F.col("admission_date") + MICROSECOND
    admissions = stays.select(
        "patient_key", known_from.alias("at"), F.lit(1).alias("admission")
    )
    discharges = stays.filter("discharge_date IS NOT NULL").select(
        "patient_key",
        F.greatest(known_from, "discharge_date").alias("at"),
        "discharge_date",
    )
    new_codes = (
        with_code_set(stays, diagnoses)
        .withColumn("code", F.explode("codes"))
        .groupBy("patient_key", "code")
        .agg(F.min(known_from).alias("at"), F.lit(1).alias("new_code"))
    )
    lookup_times = (
        stays.select("encounter_id", "patient_key", "admission_date")
        .withColumn("days_back", F.explode(F.lit([0, *lookback_days])))
        .withColumn("at", F.col("admission_date") - F.lit(DAY) * F.col("days_back"))
    )
    as_of_aggregates = aggregate_as_of(
        lookup_times,
        union_all([admissions, discharges, new_codes]),
        ["patient_key"],
        "at",
        hot=find_hot_patients(stays),
        admitted=before(F.sum, F.col("admission")),
        discharged=before(F.max, F.col("discharge_date")),
        codes=before(F.sum, F.col("new_code")),
    )

    def count_sql(days_back: int) -> str:
        return f"coalesce(max(admitted) FILTER (WHERE days_back = {days_back}), 0)"

    return (
        as_of_aggregates.groupBy("encounter_id", "admission_date")
        .agg(
            *(
                F.expr(f"{count_sql(0)} - {count_sql(n)} AS prior_{n}d")
                for n in lookback_days
            ),
            calendar_days_between(F.max("discharged"), "admission_date").alias(
                "days_since_discharge"
            ),
            F.expr("coalesce(max(codes), 0) AS prior_codes"),
        )
        .drop("admission_date")
    )


def length_of_stay_distribution(
    stays: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    horizon: timedelta = DEFAULT_RULES.horizon,
) -> DataFrame:
    """Compute the mean and exact percentiles of length of stay in hours, by readmission status."""
    group_cols = ["encounter_type", "admission_type", "is_readmitted"]
    is_readmitted = F.col("next_admission") <= F.col("discharge_date") + horizon
    histogram = materialise(
        with_next_admission(stays)
        .filter("discharge_date >= admission_date")
        .withColumn("is_readmitted", is_readmitted.eqNullSafe(True))
        .groupBy(
            *group_cols,
            hours_between("admission_date", "discharge_date").alias("value"),
        )
        .agg(F.count("*").alias("frequency"))
    )
    return (
        rank_histogram(histogram, group_cols, slice_by=F.floor("value"))
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("stays"),
            F.expr("sum(value * frequency) / sum(frequency) AS mean_hours"),
            *(
                interpolated_percentile(p / 100).alias(f"p{p}_hours")
                for p in percentiles
            ),
        )
    )


def compute_daily_census(encounters_with_end: DataFrame) -> DataFrame:
    """Compute daily admissions, departures, midnight occupancy and peak occupancy.

    Requires the ``end_of_encounter`` column added by ``with_stay_end``. An encounter covers the
    half-open interval [admission, end), which is empty if the end is null or before admission.
    """
    intervals = materialise(
        encounters_with_end.selectExpr(
            "admission_date", "greatest(admission_date, end_of_encounter) AS end"
        )
    )
    events = intervals.selectExpr(
        "stack(2, admission_date, 1, 0, end, 0, 1) AS (at, came, went)"
    )
    date_spine = (
        intervals.agg(
            F.expr("sequence(date(min(admission_date)), date(max(end))) AS days")
        )
        .select(F.explode("days").alias("day"))
        .selectExpr("CAST(day AS timestamp_ntz) AS at", "0 AS came", "0 AS went")
    )
    event_counts = (
        events.unionByName(date_spine)
        .groupBy("at")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    )
    day = F.to_date("at")
    return (
        with_running_aggregates(
            event_counts,
            [],
            ["at"],
            slice_by=day,
            present=cumulative_aggregate(F.sum, F.expr("came - went")),
        )
        .groupBy(day.alias("census_day"))
        .agg(
            F.sum("came").alias("admissions"),
            F.sum("went").alias("ends"),
            F.min_by("present", "at").alias("midnight_census"),
            F.max("present").alias("peak_census"),
        )
    )


def build_episodes(
    stays: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Merge each patient's overlapping or adjacent stays, and flag readmission per episode.

    An episode starts at an admission with no stay already active and ends when no active stays
    remain. A stay whose discharge is null or before admission is a zero-length interval at
    admission time.
    """
    hot_patients = find_hot_patients(stays)
    end_sql = "greatest(admission_date, discharge_date)"
    event_counts = (
        stays.selectExpr(
            "patient_key",
            f"stack(2, admission_date, 1, 0, {end_sql}, 0, 1) AS (at, came, went)",
        )
        .groupBy("patient_key", "at")
        .agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    )
    running_counts = with_running_aggregates(
        event_counts,
        ["patient_key"],
        ["at"],
        hot=hot_patients,
        begun=cumulative_aggregate(F.sum, F.col("came")),
        ended=cumulative_aggregate(F.sum, F.col("went")),
    )
    boundaries = materialise(
        running_counts.selectExpr(
            "patient_key",
            "at",
            "begun - came AS begun_before",
            "if(begun - came = ended - went, at, NULL) AS opening",
            "if(begun = ended, struct(at, begun), NULL) AS closing",
        ).filter("opening IS NOT NULL OR closing IS NOT NULL")
    )
    paired_boundaries = with_running_aggregates(
        boundaries,
        ["patient_key"],
        ["at"],
        hot=hot_patients,
        next_opening=following_aggregate(F.min, F.col("opening")),
        next_closing=following_aggregate(F.min, F.col("closing")),
    )
    episode_end = F.coalesce("closing", "next_closing")
    return paired_boundaries.filter("opening IS NOT NULL").select(
        "patient_key",
        F.col("opening").alias("episode_start"),
        episode_end["at"].alias("episode_end"),
        (episode_end["begun"] - F.col("begun_before")).alias("stays"),
        (F.col("next_opening") <= episode_end["at"] + horizon)
        .eqNullSafe(True)
        .alias("is_readmitted"),
    )
