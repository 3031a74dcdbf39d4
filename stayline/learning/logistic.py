"""Ridge logistic regression of ``is_readmitted`` on standardised inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.statistics import logistic
from stayline.learning.features import Scale, fit_scales, standardise
from stayline.learning.newton import (
    minimise,
    pairwise_products,
    unpack_symmetric,
    with_score,
)
from stayline.sources.frames import create_small_dataframe

TERMS_SCHEMA = "term string, coefficient double, mean double, deviation double"


@dataclass(frozen=True)
class LogisticModel:
    """Standardised coefficients and the scaling parameters needed to score new stays."""

    intercept: float
    coefficients: dict[str, float]
    scales: dict[str, Scale]

    def probability(self, inputs: Mapping[str, Column]) -> Column:
        """Return the predicted readmission probability, given the inputs used in training."""
        scaled = standardise(inputs, self.scales)
        terms = (scaled[name] * weight for name, weight in self.coefficients.items())
        return logistic(sum(terms, F.lit(self.intercept)))

    def to_terms(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per term."""
        rows = [
            (name, weight, *self.scales[name])
            for name, weight in self.coefficients.items()
        ]
        return create_small_dataframe(
            spark, [*rows, ("intercept", self.intercept)], TERMS_SCHEMA
        )

    @classmethod
    def from_terms(cls, terms: DataFrame) -> LogisticModel:
        """Deserialise a model from the output of ``to_terms``."""
        rows_by_term = {row.term: row for row in sorted(terms.collect())}
        return cls(
            rows_by_term.pop("intercept").coefficient,
            {name: row.coefficient for name, row in rows_by_term.items()},
            {
                name: Scale(row.mean, row.deviation)
                for name, row in rows_by_term.items()
            },
        )


def fit_logistic(
    df: DataFrame, inputs: Mapping[str, Column], penalty: float
) -> LogisticModel:
    """Minimise the mean log loss plus ``penalty`` times the squared coefficients.

    The intercept is not penalised. ``df`` must contain both classes. It is scanned once per
    iteration, so it should be stored or materialised.
    """
    scales = fit_scales(df, inputs)
    scaled = df.withColumns(standardise(inputs, scales))
    terms = ["1", *inputs]
    log_loss = (
        "greatest(score, 0) + log1p(exp(-abs(score))) - if(is_readmitted, score, 0)"
    )
    gradient_terms = [f"(p - int(is_readmitted)) * {term}" for term in terms]
    hessian_terms = [f"p * (1 - p) * {product}" for product in pairwise_products(terms)]
    sums_sql = ", ".join(
        f"sum({term})" for term in ["1D", log_loss, *gradient_terms, *hessian_terms]
    )

    def loss(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        predictions = with_score(scaled, beta, terms).withColumn(
            "p", logistic(F.col("score"))
        )
        count, *totals = predictions.agg(F.expr(f"array({sums_sql})")).first()[0]
        value, gradient, hessian = np.split(
            np.array(totals) / count, [1, 1 + len(terms)]
        )
        return value[0], gradient, unpack_symmetric(hessian, len(terms))

    intercept, *coefficients = minimise(loss, [0, *[penalty] * len(inputs)]).tolist()
    return LogisticModel(intercept, dict(zip(inputs, coefficients)), scales)
