"""Audits of the key and accepted-value constraints that the sources declare but do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.joins import prepare_lookup, salted_join
from stayline.operators.pruning import BloomFilter
from stayline.quality.checks import AcceptedValues
from stayline.rules import ENCOUNTER_TYPES
from stayline.sources.inputs import Sources
from stayline.sources.schemas import ENCOUNTERS
from stayline.sources.scratch import materialise


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys. ``distinct_rows`` is 1 for exact duplicates, higher for conflicts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
    )


def find_duplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Return duplicate ids with ``records`` and ``versions`` counts and ``differing_columns``.

    ``action`` is ``excluded`` for conflicting records and ``merged`` for exact duplicates, which
    share the reported ``admission_type``. Ids are counted first to avoid shuffling the full
    records of unique ids.
    """
    diff_exprs = (
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in ENCOUNTERS.names[1:]
    )
    duplicate_ids = encounters.groupBy("encounter_id").count().filter("count > 1")
    candidates = BloomFilter(duplicate_ids, "encounter_id")(encounters)
    return (
        candidates.groupBy(*ENCOUNTERS.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("encounter_id")
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("versions"),
            F.expr("if(count(*) = 1, 'merged', 'excluded') AS action"),
            F.expr(
                f"array_compact(array({', '.join(diff_exprs)})) AS differing_columns"
            ),
            F.min("admission_type").alias("admission_type"),
        )
        .filter("records > 1")
    )


def child_rows(sources: Sources) -> DataFrame:
    """Return the key columns of all diagnoses and readings, tagged with their source table."""

    def select_keys(df: DataFrame, table: str, record_id: str) -> DataFrame:
        return df.selectExpr(
            f"'{table}' AS source_table",
            f"{record_id} AS record_id",
            "encounter_id",
            "patient_key",
        )

    return select_keys(sources.diagnoses, "diagnoses", "diagnosis_id").unionByName(
        select_keys(sources.vitals, "vitals", "vital_id")
    )


def find_orphan_rows(sources: Sources) -> DataFrame:
    """Return the diagnoses and readings whose encounter does not exist.

    Orphan ids are found first with an anti join on the distinct ids. There are usually few, so
    the matching rows can then be selected without shuffling the readings.
    """
    children = child_rows(sources)
    child_ids = children.select("encounter_id").distinct()
    parent_ids = sources.encounters.select("encounter_id").distinct()
    orphan_ids = prepare_lookup(child_ids.join(parent_ids, "encounter_id", "left_anti"))
    return children.join(orphan_ids, "encounter_id", "left_semi").select(
        *children.columns
    )


def suggest_id_repairs(sources: Sources) -> DataFrame:
    """Return each unmatched encounter id with its orphan row counts and a suggested correction.

    ``candidates`` counts the existing ids that match after trimming and uppercasing, and
    ``repaired_id`` is the matching id if there is exactly one.
    """
    normalised_id = F.expr("upper(trim(encounter_id)) AS tidied")
    parent_ids = sources.encounters.select("encounter_id").distinct()
    matches = parent_ids.groupBy(normalised_id).agg(
        F.count("*").alias("candidates"),
        F.expr("if(count(*) = 1, min(encounter_id), NULL) AS repaired_id"),
    )
    return (
        child_rows(sources)
        .groupBy("encounter_id")
        .agg(
            F.expr("count_if(source_table = 'diagnoses') AS diagnoses"),
            F.expr("count_if(source_table = 'vitals') AS readings"),
        )
        .join(parent_ids, "encounter_id", "left_anti")
        .select("*", normalised_id)
        .join(matches, "tidied", "left")
        .fillna({"candidates": 0})
        .drop("tidied")
    )


def find_patient_key_mismatches(sources: Sources) -> DataFrame:
    """Return, per encounter, the diagnosis and reading patient keys that differ from its own."""
    join_keys = ["source_table", "encounter_id"]
    child_counts = materialise(
        child_rows(sources)
        .groupBy(*join_keys, F.col("patient_key").alias("child_patient_key"))
        .agg(F.count("*").alias("row_count"))
    )
    parents = sources.encounters.selectExpr(
        "encounter_id", "patient_key AS encounter_patient_key"
    )
    totals = (
        child_counts.groupBy(*join_keys)
        .agg(F.sum("row_count").alias("total_rows"))
        .join(parents.distinct(), "encounter_id")
    )
    return (
        salted_join(child_counts, totals, join_keys)
        .filter("child_patient_key <> encounter_patient_key")
        .select(
            *join_keys,
            "child_patient_key",
            "encounter_patient_key",
            "row_count",
            "total_rows",
        )
    )


def find_invalid_encounter_types(
    encounters: DataFrame, accepted: Sequence[str] = ENCOUNTER_TYPES
) -> DataFrame:
    """Return each encounter type not in ``accepted``, with its counts and admission date range."""
    check = AcceptedValues("accepted_encounter_types", "encounter_type", accepted)
    return (
        check.failing_rows(encounters)
        .groupBy("encounter_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("encounter_id").alias("encounter_count"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
    )
