"""Compute vitals features from mergeable partial aggregates, for windows built incrementally."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.functions.statistics import variance_from_sums
from stayline.operators.scans import MergeFunction
from stayline.plans.vitals import MEASURES

# Squares of values up to this magnitude are summed exactly; larger ones could overflow a decimal.
MAX_EXACT_VALUE = 10**13


def mergeable_aggregates() -> dict[str, tuple[MergeFunction, str]]:
    """Map each partial aggregate of the vitals features to its merge function and SQL expression."""
    aggregates = {"readings": (F.sum, "count(*)")}
    for measure, column in MEASURES.items():
        in_range = f"{column} BETWEEN -{MAX_EXACT_VALUE} AND {MAX_EXACT_VALUE}"
        exact_value = f"CAST(if({in_range}, {column}, NULL) AS decimal(14, 0))"
        aggregates |= {
            f"n_{measure}": (F.sum, f"count({column})"),
            f"sum_{measure}": (F.sum, f"sum(CAST({column} AS decimal(28, 0)))"),
            f"squares_{measure}": (F.sum, f"sum({exact_value} * {exact_value})"),
            f"huge_squares_{measure}": (
                F.sum,
                f"sum(if({in_range}, NULL, pow({column}, 2)))",
            ),
            f"min_{measure}": (F.min, f"min({column})"),
            f"max_{measure}": (F.max, f"max({column})"),
        }
    return aggregates


def reading_aggregates() -> list[Column]:
    """Return the expressions that compute ``mergeable_aggregates`` over raw readings."""
    return [
        F.expr(f"{sql} AS {name}") for name, (_, sql) in mergeable_aggregates().items()
    ]


def _variance(measure: str) -> Column:
    """Compute the sample variance, shifting exact sums by the minimum to avoid cancellation."""
    prefixes = ("n", "sum", "squares", "huge_squares", "min", "max")
    n, total, squares, huge_squares, minimum, maximum = (
        F.col(f"{prefix}_{measure}") for prefix in prefixes
    )
    shifted_total = total - minimum.cast("decimal(19, 0)") * n
    shifted_squares = squares - minimum * (total + shifted_total)
    return (
        F.when(
            huge_squares.isNull(), variance_from_sums(n, shifted_total, shifted_squares)
        )
        .when((n > 1) & (minimum == maximum), 0.0)
        .otherwise(variance_from_sums(n, total, huge_squares + F.zeroifnull(squares)))
    )


def features_from_aggregates() -> dict[str, Column]:
    """Return the mean and sample variance of both measures, keyed by feature name."""
    features = {}
    for measure in MEASURES:
        features[f"avg_{measure}"] = F.expr(
            f"try_divide(double(sum_{measure}), n_{measure})"
        )
        features[f"var_{measure}"] = _variance(measure)
    return features
