"""Statistical expressions whose Spark built-ins are missing or depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_variance(column: str) -> str:
    """Return SQL for the sample variance of an integer column (null for fewer than two values).

    Rounding in ``var_samp`` depends on partitioning, so a rebuilt table would differ in its last
    digits and constant input might not give exactly 0. Integer sums are exact in a double up to
    2^53; beyond that, this falls back to ``var_samp``.
    """
    value = f"double(`{column}`)"
    n = f"double(count({value}))"
    total = f"sum({value})"
    sum_sq = f"sum({value} * {value})"
    exact = f"try_divide({n} * {sum_sq} - {total} * {total}, {n} * ({n} - 1))"
    return f"if({n} * {sum_sq} < {2**53}, {exact}, var_samp({value}))"


def integer_slope(y: str, x: str, where: str = "true") -> Column:
    """Return an aggregate for the least-squares slope of ``y`` on ``x``, both integer columns.

    The result is null for fewer than two distinct ``x`` values. ``regr_slope`` loses precision when
    the ``x`` values are close together, so it is only a fallback if the exact decimal sums overflow.
    """
    filt = f"FILTER (WHERE {where} AND `{x}` IS NOT NULL AND `{y}` IS NOT NULL)"
    x_dec, y_dec = (f"CAST(`{name}` AS decimal(19, 0))" for name in (x, y))

    def scaled_covariance(a: str, b: str) -> str:
        products = f"try_multiply(count(*) {filt}, try_sum({a} * {b}) {filt})"
        return f"double(try_subtract({products}, try_multiply(sum({a}) {filt}, sum({b}) {filt})))"

    exact = f"try_divide({scaled_covariance(x_dec, y_dec)}, {scaled_covariance(x_dec, x_dec)})"
    slope = f"coalesce({exact}, regr_slope(`{y}`, `{x}`) {filt})"
    return F.expr(f"if(min(`{x}`) {filt} < max(`{x}`) {filt}, {slope}, NULL)")


def variance_from_sums(n: Column, total: Column, sum_sq: Column) -> Column:
    """Compute the sample variance of ``n`` values from their sum and sum of squares.

    The relative error is about ``1e-16 * mean^2 / variance``.
    """
    n, total, sum_sq = (value.cast("double") for value in (n, total, sum_sq))
    return F.when(
        n > 1, F.greatest(n * sum_sq - total * total, F.lit(0.0)) / (n * (n - 1))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return a proportion's lower and upper Wilson score bounds, without continuity correction."""
    rate = successes / trials
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * (1 - rate) + z * z / 4)
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper
