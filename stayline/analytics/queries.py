"""Predefined analytics queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.analytics import follow_up, rates, studies, utilization
from stayline.analytics.bootstrap import bootstrap_rates
from stayline.analytics.sensitivity import compare_rules
from stayline.plans.cohort import read_stays
from stayline.plans.mart import build_mart
from stayline.plans.returns import read_outcomes
from stayline.plans.vitals import with_stay_end
from stayline.rules import EXTRACT_TIME
from stayline.sources.inputs import read_input, read_sources


def first_return_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first readmission of each readmitted stay, for case-level review."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return follow_up.get_first_readmissions(read_stays(spark, data_dir), diagnoses)


def return_diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary diagnosis transitions from index stay to first readmission."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return follow_up.count_code_transitions(read_outcomes(spark, data_dir), diagnoses)


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays into chains of successive readmissions."""
    return follow_up.build_readmission_chains(read_outcomes(spark, data_dir))


def readmission_survival_curve(
    spark: SparkSession, data_dir: str, observed_until: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate readmission-free survival after discharge, censoring incomplete follow-up."""
    return follow_up.estimate_survival_curve(
        read_stays(spark, data_dir), observed_until
    )


def readmission_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by month, admission type and encounter type, with all subtotals."""
    return rates.build_rate_cube(read_outcomes(spark, data_dir))


def rolling_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day readmission rate for each day."""
    return rates.rolling_rate(read_outcomes(spark, data_dir))


def readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by diagnosis code, with confidence intervals."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return rates.rates_by_code(read_outcomes(spark, data_dir), diagnoses)


def readmission_horizon_sweep(
    spark: SparkSession,
    data_dir: str,
    horizon_days: Sequence[int] = (7, 14, 30, 60, 90),
    observed_until: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Compute readmission rates per horizon, for all stays and those with complete follow-up."""
    stays = read_stays(spark, data_dir)
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return rates.rates_by_horizon(stays, diagnoses, horizon_days, observed_until)


def case_mix_adjusted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's observed readmissions with the number expected from its case mix."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return rates.compare_observed_to_expected(read_outcomes(spark, data_dir), diagnoses)


def frequent_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 patients by readmission count for each year."""
    return rates.rank_top_readmitted_patients(read_outcomes(spark, data_dir))


def readmission_rate_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute readmission rates per admission type, with patient-level bootstrap intervals."""
    return bootstrap_rates(read_outcomes(spark, data_dir), seed=seed)


def readmission_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure readmission flag sensitivity to open-stay code matching and elective returns."""
    encounters = read_input(spark, data_dir, "encounters")
    return compare_rules(encounters, read_input(spark, data_dir, "diagnoses"))


def prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history features for each stay: prior stays, days since discharge and prior codes."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return utilization.build_patient_history(read_stays(spark, data_dir), diagnoses)


def length_of_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles by readmission status."""
    return utilization.length_of_stay_distribution(read_stays(spark, data_dir))


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily admissions, departures and occupancy, including elective encounters."""
    encounters = read_input(spark, data_dir, "encounters").distinct()
    return utilization.compute_daily_census(
        with_stay_end(encounters, read_input(spark, data_dir, "vitals"))
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transfers and overlapping stays into episodes, each with a readmission flag."""
    return utilization.build_episodes(read_stays(spark, data_dir))


def cohort_attrition(
    spark: SparkSession, data_dir: str, observed_until: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the encounters and patients remaining after each cohort inclusion criterion."""
    return studies.compute_cohort_attrition(
        read_sources(spark, data_dir), observed_until
    )


def feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a baseline characteristics table comparing mart features by readmission status."""
    return studies.compute_standardised_differences(
        build_mart(read_sources(spark, data_dir))
    )


def feature_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by decile of each mart feature."""
    return studies.decile_rates(build_mart(read_sources(spark, data_dir)))


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each readmitted stay to a comparable non-readmitted stay for a case-control study."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return studies.match_controls(read_outcomes(spark, data_dir), diagnoses)
