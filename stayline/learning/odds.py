"""Training, scoring and backtesting of the readmission odds model on the mart's features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import timestamp_ntz_literal
from stayline.learning.evaluation import evaluate_scores
from stayline.learning.features import RIDGE_PENALTY, count_labels, mart_inputs
from stayline.learning.logistic import LogisticModel, fit_logistic
from stayline.plans.cohort import anchor
from stayline.rules import DEFAULT_RULES
from stayline.session import run_concurrently
from stayline.sources.scratch import materialise


def fit_odds_model(mart: DataFrame) -> LogisticModel | None:
    """Fit on a stored or materialised mart. Return None unless both classes are present."""
    return (
        fit_logistic(mart, mart_inputs(), RIDGE_PENALTY)
        if all(count_labels(mart))
        else None
    )


def score_mart(mart: DataFrame, model: LogisticModel) -> DataFrame:
    """Add a ``probability`` column to the mart using a fitted or reloaded odds model."""
    return mart.withColumn("probability", model.probability(mart_inputs()))


def backtest(
    mart: DataFrame,
    quarter_starts: Sequence[date],
    horizon: timedelta = DEFAULT_RULES.horizon,
) -> DataFrame:
    """Evaluate each quarter with a model trained only on outcomes that were final before it began.

    Quarters with no stays, or whose training data lacks either class, are omitted.
    """
    mart = materialise(mart)

    def fit_for_quarter(start: date) -> tuple[LogisticModel | None, int]:
        train_df = mart.filter(
            anchor() < timestamp_ntz_literal(datetime.combine(start, time()) - horizon)
        )
        return fit_odds_model(train_df), train_df.count()

    fit_results = run_concurrently(mart.sparkSession, fit_for_quarter, quarter_starts)
    probability = F.lit(None).cast("double")
    train_stays = F.lit(None).cast("long")
    for start, (model, train_count) in zip(quarter_starts, fit_results):
        if model is not None:
            in_quarter = F.col("quarter_start") == start
            probability = F.when(
                in_quarter, model.probability(mart_inputs())
            ).otherwise(probability)
            train_stays = F.when(in_quarter, train_count).otherwise(train_stays)
    predictions = (
        mart.withColumn("quarter_start", F.trunc(anchor(), "quarter"))
        .withColumns({"probability": probability, "train_stays": train_stays})
        .filter("train_stays IS NOT NULL")
    )
    metrics = evaluate_scores(predictions, ["quarter_start", "train_stays"])
    return metrics.withColumnRenamed("stays", "test_stays")
