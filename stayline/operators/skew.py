"""Partition sizing and hot key detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A key with more rows than this session setting is split over several tasks.
HOT_KEY_ROWS_SETTING = "spark.stayline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000


def estimate_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses every core and caps tasks at about ``rows_per_task`` rows.

    Adaptive query execution (AQE) sizes partitions by shuffle bytes, which is a poor estimate
    when the data expands after the shuffle.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Return the hot keys and their salt bucket counts (``_parts``), with a broadcast hint.

    Only the largest ``MAX_HOT_KEYS`` keys are returned, which bounds the broadcast size. This
    affects partitioning but never results: any omitted key holds less than 0.01% of the rows and
    is processed without splitting. ``max_rows`` can lower the configured hot key threshold.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if max_rows is not None:
        threshold = min(threshold, max_rows)
    return F.broadcast(
        rows.groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {threshold}) AS _parts"))
        .filter("_parts > 1")
        .orderBy(F.desc("_parts"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*keys, f"least(_parts, {MAX_SALT_BUCKETS}) AS _parts")
    )


def with_salt_bucket_count(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Add the ``_parts`` column from a ``find_hot_keys`` result; it is null for all other keys."""
    keys = [name for name in hot.columns if name != "_parts"]
    # Use null-safe equality. Regular equality would let Spark infer not-null filters in only some
    # branches of a plan, which prevents shuffle reuse between them.
    renamed_hot_keys = hot.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in keys))
    return rows.join(renamed_hot_keys, join_condition, "left").drop(
        *(f"_hot_{key}" for key in keys)
    )
