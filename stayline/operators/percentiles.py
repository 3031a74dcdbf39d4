"""Exact ranks and percentiles of large groups, without collecting a group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.operators.scans import (
    following_aggregate,
    before,
    with_running_aggregates,
)


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], slice_by: Column
) -> DataFrame:
    """Rank a histogram that has one row per key and ``value``, with its ``frequency``.

    Adds ``smaller``, the number of observations in the group below the value, and ``total``, the
    group's observation count. ``slice_by`` buckets ``value`` into ranges to partition the work.
    """
    frequency = F.col("frequency")
    ranked = with_running_aggregates(
        histogram,
        keys,
        ["value"],
        slice_by=slice_by,
        smaller=before(F.sum, frequency),
        greater=following_aggregate(F.sum, frequency),
    ).fillna({"smaller": 0, "greater": 0})
    return ranked.withColumn("total", F.expr("smaller + frequency + greater")).drop(
        "greater"
    )


def value_at_rank(position: Column) -> Column:
    """Aggregate a ranked histogram to the value at a zero-based position in sorted order."""
    smaller_count = F.col("smaller")
    contains_position = (smaller_count <= position) & (
        position < smaller_count + F.col("frequency")
    )
    return F.max(F.when(contains_position, F.col("value")))


def interpolated_percentile(fraction: float) -> Column:
    """Aggregate a ranked histogram to a percentile using linear interpolation."""
    position = (F.col("total") - 1) * fraction
    low = value_at_rank(F.floor(position))
    high = value_at_rank(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))
