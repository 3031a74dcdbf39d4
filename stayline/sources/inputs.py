"""Readers for an input directory containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline.sources.schemas import FEED_NAMES, INPUTS


class Sources(NamedTuple):
    """One DataFrame for each of the three source tables, or for each of their update feeds."""

    encounters: DataFrame
    diagnoses: DataFrame
    vitals: DataFrame


def input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the encounters, diagnoses and vitals tables."""
    return Sources(*(read_input(spark, data_dir, name) for name in Sources._fields))


def read_feeds(spark: SparkSession, data_dir: str) -> Sources:
    """Read the update feeds for encounters, diagnoses and vitals."""
    return Sources(
        *(read_input(spark, data_dir, FEED_NAMES[name]) for name in Sources._fields)
    )
