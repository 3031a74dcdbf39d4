"""Test pruning filters, which allow false positives but never false negatives."""

from __future__ import annotations

from stayline.functions.times import DAY, HOUR, MICROSECOND
from stayline.operators import pruning
from stayline.operators.joins import fits_broadcast
from stayline.operators.pruning import BloomFilter, build_time_range_filter
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import store
from tests.rows import NOON, sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(pruning, "SIEVE_WORD_BITS", 8)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    target_keys = df.filter("key IS NULL OR key % 10 = 0")
    filtered = BloomFilter(target_keys, "key")(df)
    assert target_keys.exceptAll(filtered).isEmpty() and 2000 < filtered.count() < 3000


def test_time_range_filter_skips_largest_gaps_and_is_pushed_down(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(pruning, "MAX_RANGES", 2)
    ranges = [(NOON + day * DAY, NOON + day * DAY + HOUR) for day in (0, 2, 50)]
    ranges_df = create_small_dataframe(
        spark, ranges, "since timestamp_ntz, until timestamp_ntz"
    )
    inside = [NOON, NOON + DAY, ranges[1][1], *ranges[2]]
    outside = [
        NOON - MICROSECOND,
        ranges[1][1] + MICROSECOND,
        ranges[2][1] + MICROSECOND,
    ]
    stored = store(
        create_small_dataframe(
            spark, [(t,) for t in inside + outside], "t timestamp_ntz"
        )
    )
    filtered = stored.filter(build_time_range_filter(ranges_df, "since", "until", "t"))
    assert sorted(sorted_tuples(filtered)) == [(t,) for t in inside]
    filtered.explain("formatted")
    assert "Or(LessThanOrEqual(t,2023-03-03T13:00)" in capsys.readouterr().out


def test_fits_broadcast_accounts_for_row_size(spark):
    def make_df(length):
        return spark.range(100).selectExpr(
            f"struct(array(repeat('x', {length}), NULL)) AS wide"
        )

    assert fits_broadcast(make_df(1000)) and not fits_broadcast(make_df(1_000_000))
