"""Ridge Cox regression for time to readmission, which MLlib does not provide.

Durations are whole days within the horizon, so one aggregation per iteration reduces any number of
stays to a few sums per day. These are sufficient to compute the partial likelihood.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import calendar_days_between, timestamp_ntz_literal
from stayline.learning.features import (
    RIDGE_PENALTY,
    fit_scales,
    mart_inputs,
    standardise,
)
from stayline.learning.newton import (
    Loss,
    minimise,
    pairwise_products,
    unpack_symmetric,
    with_score,
)
from stayline.rules import DEFAULT_RULES
from stayline.sources.schemas import FEATURES
from stayline.sources.scratch import materialise_and_count


def _compute_daily_sums(subjects: DataFrame, terms: list[str]) -> np.ndarray:
    """Sum each term per follow-up day, in descending day order."""
    sums_sql = ", ".join(f"sum(double({term}))" for term in terms)
    daily_sums = subjects.groupBy("day").agg(F.expr(f"array({sums_sql})")).collect()
    return np.array([row for _, row in sorted(daily_sums, reverse=True)])


def _build_partial_likelihood_loss(subjects: DataFrame) -> Loss:
    """Build the mean negative log partial likelihood loss, using Breslow's method for ties."""
    terms = ["1", *FEATURES]
    totals = _compute_daily_sums(
        subjects, ["1", *(f"if(is_readmitted, {term}, 0)" for term in terms)]
    )
    totals /= totals[:, 0].sum()
    events = totals[:, 1]
    event_features = totals[:, 2:].sum(axis=0)
    products = [f"risk * {product}" for product in pairwise_products(terms)]

    def loss(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        weighted = with_score(subjects, beta, FEATURES).withColumn(
            "risk", F.exp("score")
        )
        # A cumulative sum from the latest day gives the moments of each day's risk set.
        moments = unpack_symmetric(
            _compute_daily_sums(weighted, products).cumsum(axis=0), len(terms)
        )
        risk = moments[:, 0, 0]
        mean = moments[:, 0, 1:] / risk[:, None]
        covariance = (
            moments[:, 1:, 1:] / risk[:, None, None]
            - mean[:, :, None] * mean[:, None, :]
        )
        value = events @ np.log(risk) - event_features @ beta
        return (
            value,
            events @ mean - event_features,
            np.tensordot(events, covariance, 1),
        )

    return loss


def fit_hazard_ratios(
    mart: DataFrame,
    observed_until: datetime,
    horizon: timedelta = DEFAULT_RULES.horizon,
    penalty: float = RIDGE_PENALTY,
) -> dict[str, float]:
    """Return each feature's hazard ratio per standard deviation; empty without readmissions.

    A stay that was not readmitted is censored at the horizon or at ``observed_until``.
    """
    cutoff = timestamp_ntz_literal(observed_until)
    censoring_day = F.least(
        calendar_days_between("discharge_date", cutoff), F.lit(horizon.days)
    )
    discharged = mart.filter(F.col("discharge_date") < cutoff).select(
        F.coalesce("days_to_readmission", censoring_day).alias("day"),
        "is_readmitted",
        *FEATURES,
    )
    subjects, num_events = materialise_and_count(
        discharged, where=F.col("is_readmitted")
    )
    if not num_events:
        return {}
    scaled = subjects.withColumns(
        standardise(mart_inputs(), fit_scales(subjects, mart_inputs()))
    )
    beta = minimise(_build_partial_likelihood_loss(scaled), [penalty] * len(FEATURES))
    return dict(zip(FEATURES, np.exp(beta).tolist()))
