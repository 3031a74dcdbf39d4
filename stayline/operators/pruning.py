"""Filters that prune a large table to the rows a batch needs before any shuffle.

Both filters allow false positives but never false negatives. Their size is bounded, so they work
the same way for any batch size and for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import MICROSECOND, period_index, period_start

RowFilter = Callable[[DataFrame], DataFrame]

# A Bloom filter has at most 2^20 64-bit words, giving a false positive rate under 10% for ten
# million keys. A wide filter has that many words per key bit and keeps that rate for forty million.
SIEVE_WORD_BITS = 20
BITS_PER_KEY = 4

# A filter with more time ranges than this costs more to plan than it saves.
MAX_RANGES = 16


class BloomFilter:
    """A Bloom filter that keeps the rows whose keys may occur in ``build_df``.

    Membership depends only on the keys, so it keeps either all or none of a key's rows in any table.
    """

    def __init__(self, build_df: DataFrame, *keys: str, wide: bool = False) -> None:
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = f"shiftrightunsigned({key_hash}, {64 - SIEVE_WORD_BITS})"
        bit_positions = (
            f"int({key_hash} >> {6 * i} & 63)" for i in range(BITS_PER_KEY)
        )
        bits = [f"shiftleft(1L, {position})" for position in bit_positions]
        masks = {
            f"_bits{i}": mask
            for i, mask in enumerate(bits if wide else [" | ".join(bits)])
        }
        word_aggs = (F.expr(f"bit_or({mask}) {name}") for name, mask in masks.items())
        all_bits_set = " AND ".join(
            f"(({mask}) & ~{name}) = 0" for name, mask in masks.items()
        )
        self.keys = keys
        self._words = build_df.groupBy(F.expr(f"{word_index} _word")).agg(*word_aggs)
        self._passes = F.expr(f"{word_index} = _word AND {all_bits_set}")

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._words), self._passes, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows the filter drops. None of their keys occurs in ``build_df``."""
        return df.join(F.broadcast(self._words), self._passes, "left_anti")

    def once(self, df: DataFrame, sparing: str = "false") -> DataFrame:
        """Return rows that pass the filter or match the ``sparing`` predicate, using a single join.

        With ``__call__``, Spark pushes the semi join into each branch of a union, duplicating the
        entire plan of ``build_df``.
        """
        probed = df.join(F.broadcast(self._words), self._passes, "left")
        return probed.filter(f"_word IS NOT NULL OR ({sparing})").drop(
            *self._words.columns
        )


def build_time_range_filter(
    intervals: DataFrame, start: str, end: str, column: str
) -> Column:
    """Build a predicate that covers all the time intervals and can be pushed down to Parquet.

    The predicate excludes the longest gaps between intervals.
    """
    bounds = period_index(F.min(start), MICROSECOND), period_index(
        F.max(end), MICROSECOND
    )
    ranges = sorted(
        row[1:] for row in intervals.groupBy(F.to_date(start)).agg(*bounds).collect()
    )
    if not ranges:
        return F.lit(False)
    starts = [low for low, _ in ranges]
    ends = list(accumulate((high for _, high in ranges), max))
    gaps = [(low, high) for low, high in zip(ends, starts[1:]) if low < high]

    def to_timestamp(micros: int) -> Column:
        return period_start(F.lit(micros), MICROSECOND)

    predicate = F.col(column).between(to_timestamp(starts[0]), to_timestamp(ends[-1]))
    for low, high in sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]:
        predicate &= (F.col(column) <= to_timestamp(low)) | (
            F.col(column) >= to_timestamp(high)
        )
    return predicate
