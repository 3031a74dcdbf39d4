"""Predefined vital signs queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.monitoring import final_window, series, summaries
from stayline.plans.cohort import read_stays
from stayline.sources.inputs import read_input
from stayline.sources.tables import Warehouse


def _read_stays_and_vitals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_stays(spark, data_dir), read_input(spark, data_dir, "vitals")


def vitals_lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: Sequence[int] = (6, 12, 24, 48, 72),
) -> DataFrame:
    """Compute vitals features for multiple lookbacks to help choose a window length."""
    return final_window.statistics_by_lookback(
        *_read_stays_and_vitals(spark, data_dir), lookback_hours
    )


def robust_final_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final-24-hour features that are robust to sensor faults and duplicate rows."""
    return final_window.robust_statistics(*_read_stays_and_vitals(spark, data_dir))


def last_vitals_at_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known heart rate and oxygen saturation at each discharge."""
    return final_window.last_values_at_discharge(
        *_read_stays_and_vitals(spark, data_dir)
    )


def final_vitals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vital sign's final-window slope and its change since the first day."""
    return final_window.compute_trends(*_read_stays_and_vitals(spark, data_dir))


def final_24h_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stay's final 24 hours of readings to a regular hourly series."""
    return final_window.resample_hourly(*_read_stays_and_vitals(spark, data_dir))


def rolling_24h_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour vitals features at every reading timestamp."""
    return series.rolling_statistics(read_input(spark, data_dir, "vitals"))


def low_spo2_episodes(
    spark: SparkSession, data_dir: str, threshold: int = 90
) -> DataFrame:
    """Find episodes of low oxygen saturation, which a stay's minimum alone does not capture."""
    return series.low_saturation_runs(read_input(spark, data_dir, "vitals"), threshold)


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring coverage per stay to explain missing or sparse vitals features."""
    return series.coverage(*_read_stays_and_vitals(spark, data_dir))


def approx_vitals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and overall quantiles of the raw measures to assess the valid ranges."""
    return summaries.monthly_quantiles(read_input(spark, data_dir, "vitals"))


def approx_monitored_patients(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day distinct monitored patients from stored daily sketches."""
    daily = summaries.daily_summaries(read_input(spark, data_dir, "vitals"))
    stored = (warehouse or Warehouse.scratch(spark)).store("daily_monitoring", daily)
    return summaries.estimate_rolling_patients(stored)


def approx_heavy_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter encounters, e.g. from placeholder IDs or faulty monitors."""
    return summaries.find_heavy_hitter_encounters(read_input(spark, data_dir, "vitals"))
