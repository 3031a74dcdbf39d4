"""Tests comparing sketch and bootstrap estimates with exact counts and analytic formulas."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.analytics.queries import readmission_rate_bootstrap
from stayline.monitoring import summaries
from stayline.monitoring.queries import (
    approx_heavy_encounters,
    approx_monitored_patients,
)
from stayline.plain_sql import plain_sql
from tests.comparison import run_sql
from tests.rows import by_first_column, sorted_tuples


def load_readings(data_dir):
    return run_sql(
        "SELECT *, recorded_at::date AS day FROM vitals", data_dir
    ).to_pandas()


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_distinct_patient_estimates_are_within_tolerance(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    readings = load_readings(data_dir)
    patients_by_day = readings.groupby("day").patient_key.agg(set)
    daily_counts = readings.day.value_counts()
    estimates = by_first_column(approx_monitored_patients(spark, data_dir, warehouse))
    assert set(estimates) == set(patients_by_day.index)
    for day, (row_count, daily_estimate, trailing_estimate) in estimates.items():
        trailing_sets = (
            patients
            for other_day, patients in patients_by_day.items()
            if 0 <= (day - other_day).days < 30
        )
        assert row_count == daily_counts[day]
        assert daily_estimate == pytest.approx(
            len(patients_by_day[day]), rel=0.03, abs=1
        )
        assert trailing_estimate == pytest.approx(
            len(set().union(*trailing_sets)), rel=0.03, abs=1
        )

    start_date = date(2024, 3, 10)
    end_date = date(2025, 3, 20)
    sketches_df = warehouse.table("daily_monitoring").read()
    readings_in_range = readings[readings.day.between(start_date, end_date)]
    assert summaries.estimate_patients_between(
        sketches_df, start_date, end_date
    ).first() == pytest.approx(
        (len(readings_in_range), readings_in_range.patient_key.nunique()), rel=0.03
    )


@pytest.mark.parametrize("data", ["awkward_dir", "large_sample_dir"])
def test_reports_all_heavy_hitters_and_no_low_frequency_encounters(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    readings = load_readings(data_dir)
    months = readings.day.map(lambda day: day.replace(day=1))
    monthly_totals = months.value_counts()
    exact_counts = readings.groupby([months, "encounter_id"]).size()
    heavy_hitters = {
        row[:2]: row[2:]
        for row in sorted_tuples(approx_heavy_encounters(spark, data_dir))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * monthly_totals[key[0]]
    } <= set(heavy_hitters)
    for key, (estimate, total) in heavy_hitters.items():
        assert total == monthly_totals[key[0]]
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total <= exact_counts[key]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    readings = spark.range(300_000, numPartitions=5).select(
        F.expr("TIMESTAMP_NTZ '2024-01-01' AS recorded_at"),
        F.expr(
            "if(id % 200 = 0, 'heavy', if(id % 401 = 1, 'light', string(id))) AS encounter_id"
        ),
    )
    (row,) = summaries.find_heavy_hitter_encounters(readings).collect()
    assert row.encounter_id == "heavy" and row.readings == pytest.approx(1500, abs=375)


def test_bootstrap_matches_clustered_standard_error(spark, sample_dir, settings):
    outcomes = run_sql(plain_sql("outcomes"), sample_dir).to_pandas()
    result = by_first_column(readmission_rate_bootstrap(spark, sample_dir))
    assert set(result) == set(outcomes.admission_type)
    for admission_type, encounters in outcomes.groupby("admission_type"):
        rate = encounters.is_readmitted.mean()
        patient_residuals = (
            (encounters.is_readmitted - rate).groupby(encounters.patient_key).sum()
        )
        std_error = np.sqrt((patient_residuals**2).sum()) / len(encounters)
        assert result[admission_type][:3] == pytest.approx(
            (len(encounters), len(patient_residuals), rate)
        )
        if len(patient_residuals) < 200:
            assert result[admission_type][3:] == (None, None, None)
        else:
            confidence_interval = (rate - 1.96 * std_error, rate + 1.96 * std_error)
            assert result[admission_type][3] == pytest.approx(std_error, rel=0.1)
            assert result[admission_type][4:] == pytest.approx(
                confidence_interval, abs=std_error / 2
            )

    settings("spark.sql.shuffle.partitions", "3")
    assert by_first_column(readmission_rate_bootstrap(spark, sample_dir)) == result
    assert (
        by_first_column(readmission_rate_bootstrap(spark, sample_dir, seed=1)) != result
    )
