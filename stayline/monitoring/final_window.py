"""End-of-stay vitals features that extend the five provided by the mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.statistics import integer_slope
from stayline.functions.times import HOUR, MICROSECOND, periods_between
from stayline.operators.joins import interval_join, salted_join
from stayline.plans.vitals import (
    MEASURES,
    final_readings,
    vitals_statistics,
    with_stay_end,
)
from stayline.rules import DEFAULT_RULES, HEART_RATE_RANGE, SPO2_RANGE
from stayline.sources.schemas import VITALS


def statistics_by_lookback(
    stays: DataFrame, vitals: DataFrame, lookback_hours: Sequence[int]
) -> DataFrame:
    """Compute vitals features per stay and lookback, joining once at the longest lookback."""
    lookbacks = F.explode(F.lit(sorted(set(lookback_hours))).cast("array<bigint>"))
    return (
        final_readings(stays, vitals, max(lookback_hours) * HOUR)
        .withColumn("age", F.col("end_of_encounter") - F.col("recorded_at"))
        .withColumn("lookback_hours", lookbacks)
        .filter(F.col("age") <= F.lit(HOUR) * F.col("lookback_hours"))
        .groupBy("encounter_id", "lookback_hours")
        .agg(F.count("*").alias("readings"), *vitals_statistics())
    )


def robust_statistics(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Compute the exact median and median absolute deviation of each stay's valid final readings.

    Readings are deduplicated first. The valid ranges span only a few hundred integers, so a
    stay's histogram remains small regardless of its reading count.
    """
    valid_measures = {
        "heart_rate": F.when(
            HEART_RATE_RANGE.contains("heart_rate"), F.col("heart_rate")
        ),
        "spo2": F.when(SPO2_RANGE.contains("sp_02"), F.col("sp_02")),
    }
    histogram = (
        final_readings(stays, vitals, lookback)
        .select(*VITALS.names)
        .distinct()
        .withColumns(valid_measures)
        .unpivot("encounter_id", list(valid_measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("encounter_id", "measure", "value")
        .agg(F.count("*").alias("frequency"))
    )
    median = F.expr(
        "percentile(value, 0.5, frequency) OVER (PARTITION BY encounter_id, measure)"
    )

    def build_aggregates(measure: str) -> list[Column]:
        filter_sql = f"FILTER (WHERE measure = '{measure}')"
        return [
            F.expr(f"sum(frequency) {filter_sql} AS {measure}_values"),
            F.expr(f"max(median) {filter_sql} AS median_{measure}"),
            F.expr(
                f"percentile(abs(value - median), 0.5, frequency) {filter_sql} AS mad_{measure}"
            ),
        ]

    summaries = (
        histogram.withColumn("median", median)
        .groupBy("encounter_id")
        .agg(*(column for measure in MEASURES for column in build_aggregates(measure)))
    )
    return (
        stays.select("encounter_id")
        .join(summaries, "encounter_id", "left")
        .fillna({f"{measure}_values": 0 for measure in MEASURES})
    )


def last_values_at_discharge(stays: DataFrame, vitals: DataFrame) -> DataFrame:
    """Return the latest heart rate and SpO2 as of each discharge, with no lookback limit.

    Timestamp ties resolve to the worse reading: the higher heart rate or the lower SpO2.
    """
    discharges = stays.filter("discharge_date IS NOT NULL").select(
        "encounter_id", "discharge_date"
    )
    readings = vitals.select("encounter_id", "recorded_at", "heart_rate", "sp_02")
    # Bitwise NOT reverses the sort order of integers and cannot overflow.
    latest_readings = (
        salted_join(readings, discharges, ["encounter_id"])
        .filter("recorded_at <= discharge_date")
        .groupBy("encounter_id")
        .agg(
            F.expr(
                "max((recorded_at, heart_rate)) FILTER (WHERE heart_rate IS NOT NULL) AS pulse"
            ),
            F.expr(
                "max((recorded_at, ~sp_02 AS lack)) FILTER (WHERE sp_02 IS NOT NULL) AS oxygen"
            ),
        )
    )
    return discharges.join(latest_readings, "encounter_id", "left").selectExpr(
        *discharges.columns,
        "pulse.heart_rate AS last_heart_rate",
        "pulse.recorded_at AS heart_rate_at",
        "~oxygen.lack AS last_spo2",
        "oxygen.recorded_at AS spo2_at",
    )


def compute_trends(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Compute each measure's final-window hourly slope and change in mean from the first window."""
    stay_end = F.col("end_of_encounter")
    bounds = {
        "final_start": stay_end - lookback,
        "first_end": F.least(F.col("admission_date") + lookback, stay_end),
    }
    windows = (
        with_stay_end(stays, vitals)
        .withColumns(bounds)
        .selectExpr(
            "encounter_id",
            """stack(2,
                true,  final_start,    end_of_encounter,
                false, admission_date, first_end
            ) AS (is_final, start, end)""",
        )
    )
    readings = interval_join(
        vitals, windows, ["encounter_id"], "recorded_at", "start", "end"
    )

    def slope(column: str) -> Column:
        return integer_slope(column, "micros", where="is_final") * (HOUR / MICROSECOND)

    def delta(column: str) -> Column:
        return F.expr(
            f"avg(if(is_final, {column}, NULL)) - avg(if(is_final, NULL, {column}))"
        )

    trends = (
        readings.withColumn(
            "micros", periods_between("end", "recorded_at", MICROSECOND)
        )
        .groupBy("encounter_id")
        .agg(
            *(
                slope(column).alias(f"{measure}_slope")
                for measure, column in MEASURES.items()
            ),
            *(
                delta(column).alias(f"{measure}_change")
                for measure, column in MEASURES.items()
            ),
        )
    )
    return stays.select("encounter_id").join(trends, "encounter_id", "left")


def resample_hourly(
    stays: DataFrame, vitals: DataFrame, lookback: timedelta = DEFAULT_RULES.lookback
) -> DataFrame:
    """Resample the final window to a forward-filled hourly grid aligned to the end of the stay.

    Readings with the same timestamp are averaged. Values from before the window are not used.
    """
    stay_keys = ["encounter_id", "end_of_encounter"]
    columns = MEASURES.values()

    # Pre-aggregate to one value per measure and hour before collecting each stay's values.
    hour_bucket = periods_between("recorded_at", "end_of_encounter", HOUR).alias("hour")
    hourly_values = (
        final_readings(stays, vitals, lookback)
        .groupBy(*stay_keys, "recorded_at")
        .agg(*(F.avg(c).alias(c) for c in columns))
        .groupBy(*stay_keys, hour_bucket)
        .agg(
            *(
                F.expr(f"max_by({c}, nvl2({c}, recorded_at, NULL)) AS {c}")
                for c in columns
            )
        )
        .groupBy(*stay_keys)
        .agg(
            *(
                F.expr(f"collect_list(nvl2({c}, (hour, {c}), NULL)) AS {c}")
                for c in columns
            )
        )
    )

    def forward_fill(column: str) -> Column:
        available_values = f"filter({column}, value -> value.hour >= hours_before_end)"
        return F.expr(f"array_min({available_values}).{column} AS {column}")

    hour_offsets = F.expr(f"explode(sequence(0L, {lookback // HOUR}))")
    return hourly_values.withColumn("hours_before_end", hour_offsets).select(
        "encounter_id",
        "hours_before_end",
        (F.col("end_of_encounter") - F.lit(HOUR) * F.col("hours_before_end")).alias(
            "grid_time"
        ),
        *map(forward_fill, columns),
    )
