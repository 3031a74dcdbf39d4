"""Predefined pattern mining queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.mining.identities import cluster_linked_patient_keys
from stayline.mining.patterns import (
    count_code_pairs,
    mine_frequent_category_sets,
    mine_frequent_sequences,
)
from stayline.mining.similarity import find_neighbours
from stayline.plans.cohort import read_stays
from stayline.plans.returns import read_outcomes
from stayline.sources.inputs import read_input, read_sources


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring diagnosis code pairs with their counts and lift."""
    return count_code_pairs(read_input(spark, data_dir, "diagnoses"))


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of diagnosis categories with their readmission counts."""
    diagnoses = read_input(spark, data_dir, "diagnoses")
    return mine_frequent_category_sets(read_outcomes(spark, data_dir), diagnoses)


def frequent_care_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent sequences of diagnosis categories across patients' stays."""
    return mine_frequent_sequences(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )


def similar_stays_by_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stay to another patient's stay with similar diagnoses, for case comparison."""
    return find_neighbours(
        read_stays(spark, data_dir), read_input(spark, data_dir, "diagnoses")
    )


def patient_key_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of patient keys linked by shared encounters, which can mask readmissions."""
    return cluster_linked_patient_keys(read_sources(spark, data_dir))
