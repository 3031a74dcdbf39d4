"""Source data profiling: column statistics, feed freshness and late-arriving data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stayline.functions.times import (
    HOUR,
    MICROSECOND,
    hours_between,
    timestamp_ntz_literal,
    periods_between,
)
from stayline.operators.skew import estimate_num_partitions
from stayline.operators.unions import union_labelled
from stayline.rules import MAX_AGE

CELLS_PER_TASK = 3_000_000


def _partial_value_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``position`` and values, with their ``frequency`` per Arrow batch.

    Values are unpivoted into one slot column per data type to avoid casting them to strings.
    Counting per batch collapses frequent values like a partial aggregation, without holding all
    values of an input split in memory.
    """
    types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    slot_names = [f"slot{types.index(field.dataType)}" for field in df.schema]
    schema = StructType(
        [StructField(f"slot{i}", dtype) for i, dtype in enumerate(types)]
    )

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_types = {
                "slot0": pa.string(),
                **dict(zip(slot_names, batch.schema.types)),
            }
            for position, values in enumerate(batch.columns):
                if pa.types.is_nested(values.type):
                    frequency = pa.repeat(1, len(values))
                else:
                    values, frequency = values.value_counts().flatten()
                arrays = {
                    slot: pa.nulls(len(values), dtype)
                    for slot, dtype in slot_types.items()
                }
                arrays[slot_names[position]] = values
                positions = pa.repeat(position, len(values))
                yield pa.record_batch(
                    {**arrays, "position": positions, "frequency": frequency}
                )

    return df.mapInArrow(
        count_values, schema.add("position", "long").add("frequency", "long")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute completeness, exact cardinality, skew and maximum string length for each column.

    The rows are counted first to size the partitions and bound the number of values per task.
    """
    partial_counts = _partial_value_counts(df)
    slot_cols = partial_counts.drop("position", "frequency").columns
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() * len(df.columns), CELLS_PER_TASK
    )
    frequencies = (
        partial_counts.repartition(num_partitions, "position", *slot_cols)
        .groupBy("position", *slot_cols)
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn(
            "is_null", F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_cols))
        )
    )
    count_exprs = {
        "row_count": "sum(frequency)",
        "null_count": "sum(frequency) FILTER (WHERE is_null)",
        "distinct_count": "count_if(NOT is_null)",
        "top_value_rows": "max(frequency) FILTER (WHERE NOT is_null)",
    }
    stats = frequencies.groupBy("position").agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.expr("bigint(max(length(slot0))) AS max_length"),
    )
    column_names = F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    columns_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
    return (
        columns_df.join(stats, "position", "left")
        .fillna(0, list(count_exprs))
        .drop("position")
    )


def hourly_freshness(
    feeds: Mapping[str, DataFrame],
    first_check: datetime,
    last_check: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Evaluate each feed's freshness as of every hour from ``first_check`` to ``last_check``."""
    messages = union_labelled("feed", feeds)
    checks = messages.sparkSession.range((last_check - first_check) // HOUR + 1).select(
        F.explode(F.lit(list(feeds))).alias("feed"), F.col("id").alias("check_no")
    )

    # Assign each message to the first check at or after its arrival. Messages received before
    # the start of the period all go to check 0.
    start = timestamp_ntz_literal(first_check)
    check_index = periods_between(start - (HOUR - MICROSECOND), "received_at", HOUR)
    is_new = F.col("received_at") > start - HOUR
    arrivals = (
        messages.filter(F.col("received_at") <= timestamp_ntz_literal(last_check))
        .groupBy("feed", F.greatest(check_index, F.lit(0)).alias("check_no"))
        .agg(
            F.max("received_at").alias("newest"),
            F.count_distinct(F.when(is_new, F.col("update_id"))).alias("new_updates"),
        )
    )
    latest_received_at = F.max("newest").over(
        Window.partitionBy("feed").orderBy("check_no")
    )
    checked_at = start + F.lit(HOUR) * F.col("check_no")
    return checks.join(arrivals, ["feed", "check_no"], "left").select(
        "feed",
        checked_at.alias("checked_at"),
        latest_received_at.alias("newest_received_at"),
        F.coalesce("new_updates", F.lit(0)).alias("new_updates"),
        (latest_received_at > checked_at - max_age).eqNullSafe(True).alias("passed"),
    )


def daily_arrivals(feed: DataFrame, event_time: Column) -> DataFrame:
    """Summarise a feed's messages, duplicates, deletes and lateness by arrival date.

    ``event_time`` is the latest event timestamp in a record. The counts show how far back
    late-arriving data can still change a published mart.
    """
    hours_late = hours_between(event_time, "received_at")
    return (
        feed.groupBy(
            "update_id", "received_at", "is_deleted", hours_late.alias("hours_late")
        )
        .agg(F.count("*").alias("copies"))
        .groupBy(F.to_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("messages"),
            F.expr("sum(copies - 1) AS repeats"),
            F.count_if("is_deleted").alias("withdrawals"),
            F.expr("count_if(hours_late > 24) AS over_a_day_late"),
            F.expr("count_if(hours_late > 720) AS over_30_days_late"),
            F.max("hours_late").alias("max_hours_late"),
        )
    )
