"""Test the skew-safe operators against simple reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayline.functions import times
from stayline.functions.statistics import integer_slope
from stayline.functions.times import DAY, HOUR
from stayline.operators import skew
from stayline.operators.graphs import connected_components, find_roots
from stayline.operators.joins import interval_join, salted_join
from stayline.operators.percentiles import interpolated_percentile, rank_histogram
from stayline.operators.scans import (
    following_aggregate,
    aggregate_as_of,
    before,
    with_running_aggregates,
    cumulative_aggregate,
)
from stayline.operators.skew import find_hot_keys
from stayline.sources.frames import create_small_dataframe
from tests.rows import NOON, by_first_column, sorted_tuples


@pytest.fixture(scope="module")
def events(spark):
    """Create events with tied timestamps, nulls and a hot key holding a third of the rows."""
    rng = random.Random(1)
    rows = [
        (
            "hot" if n % 3 == 0 else f"k{rng.randrange(80)}",
            NOON + timedelta(minutes=20 * rng.randrange(200)),
            n,
            rng.choice([None, *range(-5, 6)]),
        )
        for n in range(600)
    ]
    return create_small_dataframe(
        spark, rows, "key string, at timestamp_ntz, id bigint, value bigint"
    )


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("slice_all", [True, False])
def test_running_aggregates_match_window_functions(events, slice_all):
    value = F.col("value")
    actual = with_running_aggregates(
        events,
        ["key"],
        ["at", "id"],
        hot=None if slice_all else find_hot_keys(events, ["key"]),
        total=cumulative_aggregate(F.sum, value),
        highest=before(F.max, value),
        lowest=following_aggregate(F.min, value),
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected = events.select(
        "*",
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_as_of_counts_tied_events_as_earlier(events):
    one = F.lit(1)
    probes = events.select("id", "key", "at")
    actual = aggregate_as_of(
        probes,
        events,
        ["key"],
        "at",
        seen=before(F.sum, one),
        due=following_aggregate(F.sum, one),
    )
    rows = events.collect()
    expected = {
        probe.id: (
            sum(row.key == probe.key and row.at <= probe.at for row in rows),
            sum(row.key == probe.key and row.at > probe.at for row in rows) or None,
        )
        for probe in rows
    }
    assert by_first_column(actual.select("id", "seen", "due")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, how):
    lookup_rows = [("hot", 1), ("hot", 2), *((f"k{n}", n) for n in range(0, 99, 2))]
    lookup = create_small_dataframe(spark, lookup_rows, "key string, payload bigint")
    assert sorted_tuples(salted_join(events, lookup, ["key"], how)) == sorted_tuples(
        events.join(lookup, "key", how)
    )


def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(events, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert sorted_tuples(find_hot_keys(events, ["key"])) == [("hot", 40)]
    assert salted_join(events, events.select("key").distinct(), ["key"]).count() == 600


def test_interval_join_includes_both_ends_and_skips_empty_intervals(spark, events):
    interval_rows = [
        ("hot", NOON + HOUR, NOON + 2 * DAY),
        ("k1", NOON + DAY, NOON),
        ("k2", None, None),
    ]
    intervals = create_small_dataframe(
        spark, interval_rows, "key string, start timestamp_ntz, end timestamp_ntz"
    )
    expected = events.join(intervals, "key").filter("at BETWEEN start AND end")
    joined = interval_join(events, intervals, ["key"], "at", "start", "end")
    assert sorted_tuples(joined) == sorted_tuples(expected)


def test_percentiles_are_exact(events):
    values = events.filter("value IS NOT NULL").selectExpr(
        "id * id / 7 + value AS value"
    )
    histogram = values.groupBy("value").agg(F.count("*").alias("frequency"))
    fractions = [0, 0.1, 0.5, 0.95, 1]
    ranked = rank_histogram(histogram, [], slice_by=F.floor(F.col("value") / 1000))
    expected = np.quantile([row.value for row in values.collect()], fractions)
    assert ranked.agg(
        *map(interpolated_percentile, fractions)
    ).first() == pytest.approx(expected)


@pytest.mark.parametrize(
    ("points", "slope"),
    [
        ([(10**11, 1), (10**11, 2), (10**11 + 1, 9), (0, None)], 7.5),
        ([(5, 1), (5, 2), (6, None)], None),
        ([(0, 0), *[(2**62, -(2**62))] * 9], pytest.approx(-1, rel=1e-14)),
    ],
)
def test_slope_is_exact_for_close_points_and_does_not_overflow(spark, points, slope):
    df = create_small_dataframe(spark, points, "x bigint, y bigint")
    assert df.agg(integer_slope("y", "x")).first()[0] == slope


def test_find_roots_handles_long_chains_merges_and_cycles(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 1000)
    edges = list(zip(nodes[:300], nodes[1:301]))
    for cycle in (nodes[301:303], nodes[303:306], nodes[306:322], nodes[322:359]):
        edges += zip(cycle, [*cycle[1:], cycle[0]])
    edges += [(node, rng.choice(nodes[:n])) for n, node in enumerate(nodes) if n >= 359]

    roots = dict(
        sorted_tuples(
            find_roots(
                create_small_dataframe(spark, edges, "node bigint, target bigint")
            )
        )
    )
    expected = reference_components(edges)
    pairings = {
        (roots.get(node, node), component) for node, component in expected.items()
    }
    assert (
        len(pairings)
        == len({root for root, _ in pairings})
        == len(set(expected.values()))
        == 5
    )


def test_connected_components_are_labelled_by_smallest_node(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(800, 900))]
    edges += [tuple(rng.sample(range(200, 600), 2)) for _ in range(220)]
    actual = connected_components(
        create_small_dataframe(spark, edges + edges[:9], "a bigint, b bigint")
    )
    assert dict(sorted_tuples(actual)) == reference_components(edges)


@pytest.mark.parametrize(
    "moment", [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 30)]
)
def test_time_arithmetic_is_independent_of_session_time_zone_and_epoch(spark, moment):
    timestamp = times.timestamp_ntz_literal(moment)
    actual = spark.range(1).select(
        times.floor_to_period(timestamp, HOUR),
        times.hours_between(times.timestamp_ntz_literal(moment - 1.5 * DAY), timestamp),
        times.calendar_days_between(
            timestamp, times.timestamp_ntz_literal(moment + 22 * HOUR)
        ),
        times.reverse_time(times.reverse_time(timestamp)),
    )
    assert sorted_tuples(actual) == [(moment.replace(minute=0), 36.0, 1, moment)]
