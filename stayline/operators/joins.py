"""Skew-aware joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from stayline.functions.times import day_number
from stayline.operators.pruning import BloomFilter
from stayline.operators.skew import find_hot_keys, with_salt_bucket_count
from stayline.sources.scratch import materialise

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# Keys that fan out in a join are split well before their input rows alone would fill a task.
ROWS_PER_PAIRING_TASK = 200


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if it is within the row limit; otherwise the join shuffles."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: eight fixed bytes plus any variable-length data."""
    fixed_size = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        data_size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_size = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        data_size = F.aggregate(
            value,
            fixed_size,
            lambda acc, x: acc + _estimate_size_bytes(x, element_type),
        )
    else:
        return fixed_size
    return F.coalesce(fixed_size + data_size, fixed_size)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df``, ideally materialised, is within the broadcast row and byte limits."""
    column_sizes = (
        _estimate_size_bytes(df[field.name], field.dataType) for field in df.schema
    )
    row_count, total_bytes = df.agg(F.count("*"), F.sum(sum(column_sizes))).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Broadcast a stored DataFrame of unknown row count or width if it is within the limits."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if it is within the limits.

    Adaptive query execution (AQE) would do the same, but only after shuffling the large side.
    """
    return broadcast_if_fits(materialise(df))


def lookup_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``small_df`` fits, and fall back to ``salted_join`` otherwise.

    When an inner or left semi join falls back, a Bloom filter prunes most unmatched rows before
    the shuffle. The join keys must have the same types on both sides.
    """
    small_df = materialise(small_df)
    if fits_broadcast(small_df):
        return large_df.join(F.broadcast(small_df), list(keys), how)
    if how in ("inner", "left_semi"):
        large_df = BloomFilter(small_df, *keys)(large_df)
    return salted_join(large_df, small_df, keys, how)


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``large_df``.

    A hot key's rows are distributed over as many salt buckets as it needs, and its rows in
    ``small_df`` are replicated for each bucket; other keys are not replicated. The salt is a hash
    of the row, so it is deterministic across task retries. Exact duplicates share a salt and are
    left for AQE to split.
    """
    hot_keys = find_hot_keys(large_df, keys, max_rows)
    salt = F.coalesce(F.pmod(F.xxhash64(*large_df.columns), "_parts"), F.lit(0))
    salted = with_salt_bucket_count(large_df, hot_keys).withColumn("_salt", salt)
    replicated = with_salt_bucket_count(small_df, hot_keys).withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_parts")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the short intervals of its key that contain it, bounds inclusive.

    Intervals are exploded to one row per day they overlap and the day is added to the join key,
    which distributes a hot key's points by date. Each key must have few intervals: every task
    then builds a hash table from an even share of them and streams the points against it, so the
    points are never sorted.

    A Bloom filter prunes most points from other days before the shuffle. It is skipped if the
    key types differ between the two sides, because the keys would hash differently.
    """
    days = F.sequence(day_number(start), day_number(end))
    intervals_by_day = intervals.filter(f"`{start}` <= `{end}`").withColumn(
        "_day", F.explode(days)
    )
    points_by_day = points.withColumn("_day", day_number(time_col))
    if points.select(*keys).dtypes == intervals.select(*keys).dtypes:
        points_by_day = BloomFilter(intervals_by_day, *keys, "_day", wide=True).once(
            points_by_day
        )
    return (
        points_by_day.join(intervals_by_day.hint("shuffle_hash"), [*keys, "_day"])
        .filter(f"`{time_col}` BETWEEN `{start}` AND `{end}`")
        .drop("_day")
    )
