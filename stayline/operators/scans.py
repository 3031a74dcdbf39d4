"""Skew-aware running aggregates and as-of lookups.

A window partitioned by patient or encounter sends all rows of a hot key, such as a placeholder ID,
to a single task. ``with_running_aggregates`` splits a key's rows into consecutive slices, computes
a partial aggregate per slice, and seeds each slice with the partial aggregates of the preceding
slices. A task then sorts only one slice of a key, or one partial aggregate per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayline.functions.times import HOUR, period_index
from stayline.operators.skew import with_salt_bucket_count

MergeFunction = Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate. ``merge`` is ``F.sum``, ``F.min`` or ``F.max``."""

    merge: MergeFunction
    value: Column
    looks_ahead: bool
    includes_row: bool


def before(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Define an aggregate over the key's preceding rows, excluding the current row."""
    return RunningAggregate(merge, value, looks_ahead=False, includes_row=False)


def cumulative_aggregate(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Define an aggregate over the key's preceding rows and the current row."""
    return RunningAggregate(merge, value, looks_ahead=False, includes_row=True)


def following_aggregate(merge: MergeFunction, value: Column) -> RunningAggregate:
    """Define an aggregate over the key's following rows, excluding the current row."""
    return RunningAggregate(merge, value, looks_ahead=True, includes_row=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    slice_by: Column | None = None,
    hot: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate; it is null where there is nothing to aggregate.

    Args:
        df: the input. It is read twice, so materialise it first if it is expensive to compute.
        keys: the columns to partition by; may be empty.
        order_by: the columns to sort each group by, ascending with nulls first.
        slice_by: splits a group into slices and must be non-decreasing along ``order_by``.
            Defaults to the hour of the first sort column.
        hot: the result of ``find_hot_keys`` on some or all of ``keys``. If given, only these
            groups are sliced and the rest use a regular window, which saves two shuffles when
            most groups are small.
    """
    slice_by = period_index(order_by[0], HOUR) if slice_by is None else slice_by
    if hot is not None:
        df = with_salt_bucket_count(df, hot)
        slice_by = F.when(F.expr("_parts IS NOT NULL"), slice_by)
    sliced = df.withColumns(
        {"_slice": slice_by, **{name: agg.value for name, agg in aggregates.items()}}
    )
    partial_aggs = (
        (sliced if hot is None else sliced.filter("_parts IS NOT NULL"))
        .groupBy(*keys, "_slice")
        .agg(*(agg.merge(name).alias(name) for name, agg in aggregates.items()))
    )

    # Spark's sort prefix is the first eight bytes of the first column, which most IDs share, so a
    # leading hash makes the large sort much cheaper.
    slice_window = Window.partitionBy(F.xxhash64(*keys, "_slice"), *keys, "_slice")

    @cache
    def build_windows(
        looks_ahead: bool, includes_row: bool
    ) -> tuple[WindowSpec, WindowSpec]:
        direction = F.desc if looks_ahead else F.asc
        across = Window.partitionBy(*keys).orderBy(direction("_slice"))
        within = slice_window.orderBy(F.desc("_carry"), *map(direction, order_by))
        start = Window.unboundedPreceding
        return across.rowsBetween(start, -1), within.rowsBetween(
            start, 0 if includes_row else -1
        )

    carry_cols = {"_carry": F.lit(True)}
    result_cols = {}
    for name, agg in aggregates.items():
        across, within = build_windows(agg.looks_ahead, agg.includes_row)
        agg_expr = agg.merge(name)
        carry_cols[name], result_cols[name] = agg_expr.over(across), agg_expr.over(
            within
        )

    # Seed each slice with one carry-in row that sorts first and holds the other slices' contribution.
    carry_rows = partial_aggs.withColumns(carry_cols).dropna(
        "all", subset=list(aggregates)
    )
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(result_cols)
        .filter("_carry IS NULL")
        .drop("_slice", "_carry", "_parts")
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    hot: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add as-of aggregates over same-key events to each probe row, without joining the inputs.

    ``before`` covers events at or before the probe's time, and ``following_aggregate`` covers
    strictly later ones. Both inputs must contain ``keys`` and ``time_col``; the aggregates
    reference the columns of ``events``.
    """
    event_values = events.select(
        *keys, time_col, *(agg.value.alias(name) for name, agg in aggregates.items())
    )
    flagged_probes = probes.withColumn("_probe", F.lit(True))
    timeline = flagged_probes.unionByName(event_values, allowMissingColumns=True)
    event_aggs = {
        name: RunningAggregate(
            agg.merge, F.col(name), agg.looks_ahead, includes_row=False
        )
        for name, agg in aggregates.items()
    }
    aggregated = with_running_aggregates(
        timeline, keys, [time_col, "_probe"], hot=hot, **event_aggs
    )
    return aggregated.filter("_probe").drop("_probe")
