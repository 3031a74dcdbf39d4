"""Anomaly scores for a stay's final window, relative to the baseline trajectory of vitals.

A reading is modelled as the baseline for its time since admission, plus a per-patient offset,
plus noise. All three are estimated from in-range readings, with stays weighted equally, so the
scores detect anomalies that fixed range checks miss. Scores are in standard deviations.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import hours_between
from stayline.operators.joins import salted_join
from stayline.plans.vitals import with_stay_end
from stayline.rules import DEFAULT_RULES, HEART_RATE_RANGE, SPO2_RANGE
from stayline.sources.scratch import materialise

# Phase n of a stay starts 2^n hours after admission; the last one is open-ended.
LAST_PHASE = 9

# The variance added by rounding readings to integers, and so a lower bound on sensor variance.
ROUNDING_VARIANCE = 1 / 12


class AnomalyResult(NamedTuple):
    """Scores per stay, baseline values per measure and phase, and variances per measure."""

    scores: DataFrame
    course: DataFrame
    variances: DataFrame


def _summarise_phases(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute count, mean and variance per stay, measure and phase, split by ``is_final``."""
    stay_bounds = with_stay_end(stays, vitals).select(
        "encounter_id", "admission_date", "end_of_encounter"
    )
    readings = vitals.select(
        "encounter_id",
        "recorded_at",
        F.when(HEART_RATE_RANGE.contains("heart_rate"), F.col("heart_rate")).alias(
            "heart_rate"
        ),
        F.when(SPO2_RANGE.contains("sp_02"), F.col("sp_02")).alias("spo2"),
    )
    hours = F.greatest(hours_between("admission_date", "recorded_at"), F.lit(1.0))
    group_cols = ["encounter_id", "phase", "is_final"]
    return (
        salted_join(readings, stay_bounds, ["encounter_id"])
        .withColumn(
            "is_final", F.col("recorded_at") >= F.col("end_of_encounter") - lookback
        )
        .filter(
            "recorded_at <= end_of_encounter AND (is_final OR recorded_at >= admission_date)"
        )
        .withColumn("phase", F.least(F.floor(F.log2(hours)), F.lit(LAST_PHASE)))
        .unpivot(group_cols, ["heart_rate", "spo2"], "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_cols, "measure")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("var"),
        )
    )


def _compute_baseline_offsets(phase_stats: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute final and earlier baseline offsets, and final-window variance, per stay and measure."""

    def weighted_mean(term: str, condition: str) -> str:
        return f"(sum(n * ({term})) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition}))"

    variance = f"{weighted_mean('var + mean * mean', 'is_final')} - pow({weighted_mean('mean', 'is_final')}, 2)"
    return (
        phase_stats.join(F.broadcast(baseline), ["measure", "phase"])
        .groupBy("encounter_id", "measure")
        .agg(
            F.expr("sum(if(is_final, n, 0)) AS final_n"),
            F.expr("sum(if(is_final, 0, n)) AS earlier_n"),
            F.expr(f"{weighted_mean('mean - usual', 'is_final')} AS final_offset"),
            F.expr(
                f"{weighted_mean('mean - usual', 'NOT is_final')} AS earlier_offset"
            ),
            F.expr(f"greatest({variance}, 0) AS spread"),
        )
        .filter("final_n > 0")
        .withColumn("spread", F.expr("try_divide(spread * final_n, final_n - 1)"))
    )


def _estimate_variances(offsets: DataFrame) -> DataFrame:
    """Estimate robust variances of readings, noise levels across stays, offsets and offset drift."""

    def clipped_percentile(expr: str, quantile: float = 0.5) -> str:
        return f"greatest(percentile_approx({expr}, {quantile}), {ROUNDING_VARIANCE}D)"

    # A standard normal variable is below 1 with probability 0.84, and its square has median 0.455.
    variance = "if(final_n >= 4, spread, NULL)"
    return offsets.groupBy("measure").agg(
        F.expr(clipped_percentile(variance)).alias("noise"),
        F.expr(
            f"pow(cbrt({clipped_percentile(variance, 0.84)} / {clipped_percentile(variance)}) - 1, 2) AS uneven_noise"
        ),
        F.expr(clipped_percentile("pow(final_offset, 2) / 0.455")).alias(
            "between_patients"
        ),
        F.expr(
            clipped_percentile("pow(final_offset - earlier_offset, 2) / 0.455")
        ).alias("drift"),
    )


def score_final_windows(
    stays: DataFrame,
    vitals: DataFrame,
    lookback: timedelta = DEFAULT_RULES.lookback,
    threshold: float = 3.0,
) -> AnomalyResult:
    """Score every stay that has an in-range reading in its final window.

    ``heart_rate_shift`` and ``spo2_shift`` compare the window with the prediction from the baseline
    and the stay's earlier readings. ``deterioration_score`` is high when heart rate rose while SpO2
    fell, ``stuck_score`` when variance is unusually low and ``erratic_score`` when it is unusually
    high. ``anomaly_score`` is their maximum; ``finding`` gives its type at or above ``threshold``.
    """
    phase_stats = materialise(_summarise_phases(stays, vitals, lookback))
    baseline = materialise(
        phase_stats.groupBy("measure", "phase").agg(F.avg("mean").alias("usual"))
    )
    offsets = materialise(_compute_baseline_offsets(phase_stats, baseline))
    variances = materialise(_estimate_variances(offsets))

    measure_scores = offsets.join(F.broadcast(variances), "measure").selectExpr(
        "encounter_id",
        "measure",
        # Shrinkage weight: more earlier readings give the stay's own offset more weight.
        "earlier_n * between_patients / (earlier_n * between_patients + noise) AS trust",
        """(final_offset - trust * coalesce(earlier_offset, 0))
            / sqrt((1 - trust) * between_patients + greatest(trust * drift, noise / final_n))
            AS shift""",
        # The cube root of a sample variance is approximately normal (Wilson and Hilferty, 1931).
        "try_divide(2, 9 * (final_n - 1)) AS blur",
        f"cbrt((spread + {ROUNDING_VARIANCE}D) / noise) - 1 + blur AS unrest",
        "-unrest / sqrt(blur) AS stuck",
        "unrest / sqrt(blur + uneven_noise) AS erratic",
    )
    scores = (
        measure_scores.groupBy("encounter_id")
        .agg(
            F.expr(
                "max(shift) FILTER (WHERE measure = 'heart_rate') AS heart_rate_shift"
            ),
            F.expr("max(shift) FILTER (WHERE measure = 'spo2') AS spo2_shift"),
            F.expr(
                "sum(if(measure = 'spo2', -shift, shift)) / sqrt(count(*)) deterioration_score"
            ),
            F.expr("greatest(max(stuck), 0) AS stuck_score"),
            F.expr("greatest(max(erratic), 0) AS erratic_score"),
        )
        .selectExpr(
            "*",
            "greatest(deterioration_score, stuck_score, erratic_score) AS anomaly_score",
            f"""CASE WHEN anomaly_score < {threshold} THEN 'usual'
                     WHEN anomaly_score = deterioration_score THEN 'deterioration'
                     WHEN anomaly_score = stuck_score THEN 'stuck_sensor'
                     ELSE 'erratic_sensor' END AS finding""",
        )
    )
    return AnomalyResult(scores, baseline, variances)
