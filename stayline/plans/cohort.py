"""Select the cohort of encounters that count as stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.rules import DEFAULT_RULES
from stayline.sources.inputs import read_input
from stayline.sources.schemas import ENCOUNTERS


def is_stay(excluded_types: Sequence[str] = DEFAULT_RULES.excluded_types) -> Column:
    """Return a predicate for encounters whose admission type qualifies them as stays."""
    return ~F.col("admission_type").isin(*excluded_types)


def deduplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Deduplicate encounters, dropping null ids and ids with conflicting records."""
    record = F.struct(*ENCOUNTERS.names[1:])
    return (
        encounters.filter("encounter_id IS NOT NULL")
        .groupBy("encounter_id")
        .agg(F.min(record).alias("lowest"), F.max(record).alias("highest"))
        .filter("lowest = highest")
        .select("encounter_id", "lowest.*")
    )


def select_stays(
    encounters: DataFrame,
    excluded_types: Sequence[str] = DEFAULT_RULES.excluded_types,
    *,
    by_id: bool = False,
) -> DataFrame:
    """Select the stays: distinct encounters whose admission type is not excluded.

    Only stays are followed up, and only stays count as returns. Rows that share an encounter_id
    must be exact duplicates, which ``deduplicate_encounters`` guarantees. With ``by_id``, the same
    rows are returned partitioned by encounter_id, so that joins on that key share one shuffle.
    """
    stays = encounters.filter(is_stay(excluded_types)).select(*ENCOUNTERS.names)
    if not by_id:
        return stays.distinct()
    records = F.collect_set(F.struct(*ENCOUNTERS.names[1:])).alias("records")
    return (
        stays.groupBy("encounter_id")
        .agg(records)
        .select("encounter_id", F.inline("records"))
    )


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stays from a folder of input tables, using the default rules."""
    return select_stays(read_input(spark, data_dir, "encounters"))


def anchor() -> Column:
    """Return the start of a stay's follow-up: its discharge, or its admission if undischarged."""
    return F.expr("coalesce(discharge_date, admission_date)")
