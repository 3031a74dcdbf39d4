"""Convenience queries for each step of the readmission model, over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.plans.all_returns import return_pairs
from stayline.plans.codes import summarise_diagnoses
from stayline.plans.cohort import read_stays
from stayline.plans.returns import flag_readmissions
from stayline.plans.views import deploy_views, view_sizes
from stayline.plans.vitals import final_readings, summarise_final_vitals, with_stay_end
from stayline.sources.inputs import read_input
from stayline.sources.tables import Warehouse


def index_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays: every distinct encounter that is not an elective admission."""
    return read_stays(spark, data_dir)


def diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter with its diagnosis count and sorted diagnosis codes."""
    return summarise_diagnoses(read_input(spark, data_dir, "diagnoses"))


def stay_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's end time and its source: discharge, last reading or unknown."""
    stays_with_end = with_stay_end(
        read_stays(spark, data_dir), read_input(spark, data_dir, "vitals")
    )
    return stays_with_end.selectExpr(
        "encounter_id",
        "end_of_encounter",
        """CASE WHEN discharge_date IS NOT NULL THEN 'discharge'
                WHEN end_of_encounter IS NOT NULL THEN 'last_reading'
                ELSE 'unknown' END AS end_source""",
    )


def final_24h_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise heart rate and oxygen saturation over each stay's last 24 hours."""
    vitals = read_input(spark, data_dir, "vitals")
    return summarise_final_vitals(read_stays(spark, data_dir), vitals)


def final_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings used for the vitals features, each with its stay's end time."""
    readings = final_readings(
        read_stays(spark, data_dir), read_input(spark, data_dir, "vitals")
    )
    return readings.select(
        "encounter_id",
        "end_of_encounter",
        "end_is_discharge",
        "vital_id",
        "recorded_at",
        "heart_rate",
        "sp_02",
    )


def readmission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's 30-day readmission flag and days to readmission."""
    return flag_readmissions(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )


def qualifying_return_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every (stay, return) pair that qualifies for the readmission flag."""
    return return_pairs(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )


def publish_model_views(
    spark: SparkSession, data_dir: str, namespace: str = "readmission_model"
) -> DataFrame:
    """Create the seven model views in a catalog namespace and report their sizes."""
    deploy_views(Warehouse.scratch(spark, namespace), data_dir=data_dir)
    return view_sizes(spark, namespace)
