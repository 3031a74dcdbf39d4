"""Vitals readings in the window before a stay's end, joined to stays on encounter_id alone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.statistics import integer_variance
from stayline.operators.joins import interval_join
from stayline.rules import DEFAULT_RULES

# Maps each measure's name in derived columns to its source column in the vitals table.
MEASURES = {"heart_rate": "heart_rate", "spo2": "sp_02"}

# The vitals features and their SQL aggregates.
VITALS_STATISTICS = {
    "avg_heart_rate": "avg(heart_rate)",
    "var_heart_rate": integer_variance("heart_rate"),
    "avg_spo2": "avg(sp_02)",
    "var_spo2": integer_variance("sp_02"),
    "min_spo2": "min(sp_02)",
}


def vitals_statistics(suffix: str = "") -> list[Column]:
    """Return aggregates for the mean and sample variance of both measures, and the minimum SpO2."""
    return [F.expr(sql).alias(name + suffix) for name, sql in VITALS_STATISTICS.items()]


def reading_time_bounds(vitals: DataFrame) -> DataFrame:
    """Return each encounter's ``first_reading`` and ``last_reading`` timestamps."""
    return vitals.groupBy("encounter_id").agg(
        F.min("recorded_at").alias("first_reading"),
        F.max("recorded_at").alias("last_reading"),
    )


def with_stay_end(stays: DataFrame, vitals: DataFrame) -> DataFrame:
    """Add ``end_of_encounter``: the discharge time, else the latest reading time, else null."""
    latest = vitals.groupBy("encounter_id").agg(
        F.max("recorded_at").alias("end_of_encounter")
    )
    return stays.join(latest, "encounter_id", "left").withColumn(
        "end_of_encounter", F.coalesce("discharge_date", "end_of_encounter")
    )


def readings_before(
    end_times: DataFrame, end_column: str, vitals: DataFrame, lookback: timedelta
) -> DataFrame:
    """Join each encounter to its readings in the ``lookback`` window ending at ``end_column``."""
    windows = end_times.withColumn("window_start", F.col(end_column) - lookback)
    readings = interval_join(
        vitals, windows, ["encounter_id"], "recorded_at", "window_start", end_column
    )
    return readings.drop("window_start")


def final_readings(
    stays: DataFrame,
    vitals: DataFrame,
    lookback: timedelta = DEFAULT_RULES.lookback,
    *,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return the readings in the ``lookback`` window before each stay's end, bounds inclusive.

    Each row includes ``end_of_encounter`` and ``end_is_discharge``. The window is not truncated at
    admission, and duplicate readings are kept. The vitals are scanned twice, or only once if
    their ``reading_time_bounds`` are passed as ``extents``.
    """
    reading_times = (
        vitals
        if extents is None
        else extents.withColumnRenamed("last_reading", "recorded_at")
    )
    end_times = with_stay_end(stays, reading_times).selectExpr(
        "encounter_id",
        "end_of_encounter",
        "discharge_date IS NOT NULL AS end_is_discharge",
    )
    return readings_before(end_times, "end_of_encounter", vitals, lookback)


def summarise_final_vitals(
    stays: DataFrame,
    vitals: DataFrame,
    lookback: timedelta = DEFAULT_RULES.lookback,
    *,
    extents: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda readings: readings,
) -> DataFrame:
    """Compute the mart's five vitals features for each stay with a reading in its final window.

    ``keep`` is an optional hook that persists the ``final_readings`` and returns the stored rows.
    """
    readings = keep(final_readings(stays, vitals, lookback, extents=extents))
    return readings.groupBy("encounter_id").agg(*vitals_statistics("_final_24h"))
