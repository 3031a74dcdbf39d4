"""Evaluation metrics for predicted probabilities against observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.statistics import wilson_interval
from stayline.operators.percentiles import rank_histogram
from stayline.sources.scratch import materialise


def _rank_scores(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    histogram = predictions.groupBy(
        *group_cols, F.col("probability").alias("value")
    ).agg(
        F.count("*").alias("frequency"), F.count_if("is_readmitted").alias("readmitted")
    )
    return rank_histogram(
        materialise(histogram), group_cols, slice_by=F.round("value", 4)
    )


def evaluate_scores(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the observed rate, mean probability, Brier score and exact ROC AUC.

    ``predictions`` must have ``probability`` and ``is_readmitted``. AUC is computed from the rank
    sum of the readmitted stays, with ties counting half; it is null unless both classes are present.
    """
    positives = "double(sum(readmitted))"
    negatives = "double(sum(frequency - readmitted))"
    rank_sum = "sum(readmitted * (smaller + (frequency + 1) / 2))"
    squared_error = (
        "readmitted * pow(1 - value, 2) + (frequency - readmitted) * pow(value, 2)"
    )
    return (
        _rank_scores(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("stays"),
            F.expr("sum(readmitted) / sum(frequency) AS observed_rate"),
            F.expr("sum(value * frequency) / sum(frequency) AS mean_probability"),
            F.expr(f"sum({squared_error}) / sum(frequency) AS brier"),
            F.expr(
                f"try_divide({rank_sum} - {positives} * ({positives} + 1) / 2, {positives} * {negatives}) auc"
            ),
        )
    )


def calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed readmission rates per score decile.

    ``calibrated`` is true if the mean prediction is within the observed rate's 95% Wilson interval.
    """
    lower, upper = wilson_interval(F.col("readmitted"), F.col("stays"))
    return (
        _rank_scores(predictions, [])
        .groupBy(F.expr("1 + 10 * smaller div total AS decile"))
        .agg(
            F.sum("frequency").alias("stays"),
            F.sum("readmitted").alias("readmitted"),
            F.expr("sum(value * frequency) / sum(frequency) AS mean_probability"),
            F.expr("sum(readmitted) / sum(frequency) AS observed_rate"),
        )
        .withColumn("calibrated", F.col("mean_probability").between(lower, upper))
    )
