"""Find the stays that were followed by a readmission (a *return*).

Stay R is a return of stay S when it is another stay of the same patient, admitted after S's anchor
and at most the horizon later. If S has no discharge, the two must also share a diagnosis code.

Both cases reduce to one rule over window partitions called *tracks*. A patient has a general track
containing all their stays, and one track per diagnosis code containing the stays with that code.
Returns are searched on the general track for a discharged stay, and on its code tracks for an
undischarged one. The earliest return is then the next admission on a track, which avoids a
pairwise self-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.times import calendar_days_between, reverse_time
from stayline.operators.pruning import BloomFilter
from stayline.operators.scans import following_aggregate, with_running_aggregates
from stayline.operators.skew import find_hot_keys
from stayline.plans.codes import with_code_set
from stayline.plans.cohort import anchor, read_stays
from stayline.rules import DEFAULT_RULES
from stayline.sources.inputs import read_input


def find_hot_patients(encounters: DataFrame) -> DataFrame:
    """Find the patient keys, typically placeholders, with too many encounters for one task."""
    return find_hot_keys(encounters, ["patient_key"])


def with_general_track(stays: DataFrame) -> DataFrame:
    """Assign every stay to its patient's general track, represented by a null ``track``."""
    return stays.withColumn("track", F.lit(None).cast("string"))


def explode_code_tracks(stays_with_codes: DataFrame) -> DataFrame:
    """Explode each stay to one row for the general track and one for each of its ``codes``."""
    return stays_with_codes.withColumn(
        "track", F.expr("explode(array_append(codes, NULL))")
    ).drop("codes")


def explode_pruned_tracks(stays_with_codes: DataFrame) -> DataFrame:
    """Apply ``explode_code_tracks``, pruning most code tracks that have no undischarged stay."""
    # With a plain explode, Spark would infer filters that prevent shuffle reuse for this branch.
    open_tracks = stays_with_codes.filter("discharge_date IS NULL").withColumn(
        "track", F.explode_outer("codes")
    )
    bloom_filter = BloomFilter(open_tracks, "patient_key", "track")
    return bloom_filter.once(
        explode_code_tracks(stays_with_codes), sparing="track IS NULL"
    )


def explode_all_tracks(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Join the stays to their diagnosis codes and apply ``explode_code_tracks``."""
    return explode_code_tracks(with_code_set(stays, diagnoses))


def follow_up_start() -> Column:
    """Return a stay's anchor on the tracks searched for its returns, and null on the others."""
    return F.when(F.expr("(track IS NULL) = (discharge_date IS NOT NULL)"), anchor())


def find_next_stay(
    tracks: DataFrame,
    hot_patients: DataFrame,
    listed_at: Column,
    seeks_from: Column,
    by: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """For each stay, find the first other stay on its tracks strictly after ``seeks_from``.

    Args:
        tracks: one row per stay and track.
        hot_patients: the skewed patient keys, from ``find_hot_patients``.
        listed_at: the row's time as a match candidate; null if it is not a candidate.
        seeks_from: the start time of the row's search; null to skip searching this track.
        by: additional partition columns.
        carried: stay columns to pass through. If any are given, every stay gets a row.

    Returns:
        ``by``, ``encounter_id`` and the struct ``found`` (at, encounter_id), for the stays with
        a match. Ties are broken by the smallest id.
    """
    # A stay whose candidate event follows its own search start may match itself, so it also
    # searches from that event. At equal times, search events sort after candidate events.
    timeline = (
        tracks.withColumns({"listed_at": listed_at, "seeks_from": seeks_from})
        .selectExpr(
            *by,
            *carried,
            "patient_key",
            "track",
            "encounter_id",
            """stack(2,
                listed_at,  false, seeks_from < listed_at,
                seeks_from, true,  true
            ) AS (at, is_search, looks_on)""",
        )
        .filter("at IS NOT NULL")
    )
    next_candidates = with_running_aggregates(
        timeline,
        [*by, "patient_key", "track"],
        ["at", "is_search", "encounter_id"],
        hot=hot_patients,
        found=following_aggregate(
            F.min, F.expr("if(is_search, NULL, struct(at, encounter_id))")
        ),
    )
    is_match = "looks_on AND found.encounter_id <> encounter_id"
    return (
        next_candidates.filter(
            f"{is_match} OR track IS NULL AND NOT is_search" if carried else is_match
        )
        .groupBy(*by, "encounter_id")
        .agg(
            F.expr(f"min(if({is_match}, found, NULL)) AS found"),
            *(F.max(name).alias(name) for name in carried),
        )
    )


def with_next_admission(stays: DataFrame) -> DataFrame:
    """Add ``next_admission``: the first start of another stay after discharge, with no horizon."""
    matches = find_next_stay(
        with_general_track(stays),
        find_hot_patients(stays),
        F.col("admission_date"),
        follow_up_start(),
    )
    next_admissions = matches.selectExpr("encounter_id", "found.at AS next_admission")
    return stays.join(next_admissions, "encounter_id", "left")


def with_first_return(
    stays: DataFrame, diagnoses: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Add each stay's readmission outcome.

    ``is_readmitted`` is never null. ``days_to_readmission`` (calendar days from the anchor),
    ``return_encounter_id`` and ``return_admission_date`` describe the earliest return, if any.
    """
    return with_outcome(stays, with_code_set(stays, diagnoses), horizon)


def with_outcome(
    stays: DataFrame,
    stays_with_codes: DataFrame,
    horizon: timedelta,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_first_return``, but use precomputed ``codes`` and pass ``carried`` through."""
    matches = find_next_stay(
        explode_pruned_tracks(stays_with_codes),
        find_hot_patients(stays),
        listed_at=F.col("admission_date"),
        seeks_from=follow_up_start(),
        carried=carried,
    )
    first_return = F.when(F.col("found.at") <= anchor() + horizon, F.col("found"))
    outcome_columns = {
        "is_readmitted": first_return.isNotNull(),
        "days_to_readmission": calendar_days_between(anchor(), first_return["at"]),
        "return_encounter_id": first_return["encounter_id"],
        "return_admission_date": first_return["at"],
    }
    return (
        stays.join(matches, "encounter_id", "left")
        .withColumns(outcome_columns)
        .drop("found")
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stays from ``data_dir`` and add their first return, using the default rules."""
    return with_first_return(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )


def flag_readmissions(
    stays: DataFrame, diagnoses: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Compute ``is_readmitted`` and ``days_to_readmission`` for every stay."""
    outcomes = with_first_return(stays, diagnoses, horizon)
    return outcomes.select("encounter_id", "is_readmitted", "days_to_readmission")


def match_returns_to_index_stays(
    stays: DataFrame, horizon: timedelta = DEFAULT_RULES.horizon
) -> DataFrame:
    """Match each return to the qualifying index stay with the latest anchor.

    This is the first-return search with the roles swapped and the time order reversed.
    ``stays`` must include the ``codes`` column.
    """
    matches = find_next_stay(
        explode_code_tracks(stays),
        find_hot_patients(stays),
        listed_at=reverse_time(follow_up_start()),
        seeks_from=reverse_time("admission_date"),
    )
    index_anchor = reverse_time("found.at")
    return (
        stays.join(matches, "encounter_id")
        .filter(F.col("admission_date") <= index_anchor + horizon)
        .select(
            "encounter_id",
            "patient_key",
            "admission_date",
            F.col("found.encounter_id").alias("index_encounter_id"),
            calendar_days_between(index_anchor, "admission_date").alias(
                "days_since_index"
            ),
        )
    )
