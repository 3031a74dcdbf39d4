"""Aggregate diagnoses per encounter. Ids and codes are always compared exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_diagnosis_count(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add ``dx_count``: the stay's diagnosis row count, including duplicates, or 0 if it has none."""
    counts = diagnoses.groupBy("encounter_id").agg(F.count("*").alias("dx_count"))
    joined = stays.join(counts, "encounter_id", "left")
    return joined.withColumn("dx_count", F.expr("coalesce(dx_count, 0)"))


def summarise_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Compute ``dx_count`` and sorted ``diagnosis_codes`` per encounter, including duplicates.

    Codes are shuffled as (code, copies) pairs and expanded only in the output row.
    """
    return (
        diagnoses.groupBy("encounter_id", F.col("diagnosis_code").alias("code"))
        .agg(F.count("*").alias("copies"))
        .groupBy("encounter_id")
        .agg(
            F.sum("copies").alias("dx_count"),
            F.sort_array(F.collect_list(F.struct("code", "copies"))).alias("codes"),
        )
        .selectExpr(
            "encounter_id",
            "dx_count",
            "flatten(transform(codes, c -> array_repeat(c.code, int(c.copies)))) diagnosis_codes",
        )
    )


def distinct_codes(diagnoses: DataFrame) -> DataFrame:
    """Return the distinct (encounter_id, diagnosis_code) pairs."""
    return diagnoses.select("encounter_id", "diagnosis_code").distinct()


def code_sets(diagnoses: DataFrame) -> DataFrame:
    """Collect each encounter's distinct codes into the sorted array ``codes``.

    The sets are partially aggregated before the shuffle and are bounded by the size of the code
    system, regardless of how many rows an encounter has.
    """
    codes = F.sort_array(F.collect_set("diagnosis_code")).alias("codes")
    return diagnoses.groupBy("encounter_id").agg(codes)


def with_code_set(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add ``codes``, which is empty for a stay without diagnoses."""
    joined = stays.join(code_sets(diagnoses), "encounter_id", "left")
    return joined.withColumn("codes", F.expr("coalesce(codes, array())"))


def with_count_and_codes(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add ``dx_count`` and unsorted ``codes`` using a single aggregation.

    ``codes`` deliberately depends on the count, so that Spark cannot prune the count from any
    branch of the plan and all branches share one scan.
    """
    summary = diagnoses.groupBy("encounter_id").agg(
        F.count("*").alias("dx_count"), F.collect_set("diagnosis_code").alias("codes")
    )
    return stays.join(summary, "encounter_id", "left").withColumns(
        {
            "dx_count": F.zeroifnull("dx_count"),
            "codes": F.expr("if(dx_count > 0, codes, array())"),
        }
    )


def primary_diagnosis_codes(diagnoses: DataFrame) -> DataFrame:
    """Select each encounter's ``lead_code`` by lowest sequence number, then by smallest code."""
    primary = F.min(F.struct("diagnosis_seq", "diagnosis_code"))
    return diagnoses.groupBy("encounter_id").agg(
        primary["diagnosis_code"].alias("lead_code")
    )


def diagnosis_category(code: Column | str) -> Column:
    """Return a diagnosis code's category: its first three characters."""
    return F.substring(code, 1, 3)
