"""Array column expressions for processing a whole document without a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def integer_range(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    start = F.lit(start)
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def _powers_of_two(max_value: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_value)) - 1)
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array, such as its running totals or maxima.

    Each pass doubles the range that an element aggregates. This takes O(n log n) steps, whereas
    appending one total at a time would copy the array n times.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda total, i: F.when(
                i >= stride, combine(acc[i - stride], total)
            ).otherwise(total),
        )

    return let(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_step),
    )


def binary_search_steps(sorted_values: Column) -> Column:
    """Return the step sizes that ``sorted_contains`` uses to search an array."""
    return F.reverse(_powers_of_two(F.size(sorted_values)))


def sorted_contains(sorted_values: Column, steps: Column, value: Column) -> Column:
    """Check whether an array in ascending order contains ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, index + step) <= value, index + step
        ).otherwise(index)

    return F.get(sorted_values, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(value)
