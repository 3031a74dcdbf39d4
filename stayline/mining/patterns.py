"""Co-occurrence, frequent itemset and sequential pattern mining over diagnoses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.joins import (
    ROWS_PER_PAIRING_TASK,
    prepare_lookup,
    broadcast_if_small,
    salted_join,
)
from stayline.operators.scans import following_aggregate, aggregate_as_of
from stayline.operators.unions import union_all
from stayline.plans.codes import (
    diagnosis_category,
    code_sets,
    distinct_codes,
    primary_diagnosis_codes,
)
from stayline.plans.returns import find_hot_patients
from stayline.sources.scratch import materialise, materialise_and_count


def count_code_pairs(diagnoses: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of codes that share an encounter.

    Codes are deduplicated first, so an encounter emits each pair once and never more pairs than the
    result contains. Encounters with very many codes are salted.
    """
    encounter_codes = materialise(distinct_codes(diagnoses))
    code_counts = prepare_lookup(encounter_codes.groupBy("diagnosis_code").count())
    encounter_count = encounter_codes.agg(F.count_distinct("encounter_id")).scalar()
    left = encounter_codes.toDF("encounter_id", "code_a")
    right = encounter_codes.toDF("encounter_id", "code_b")
    return (
        salted_join(left, right, ["encounter_id"], max_rows=ROWS_PER_PAIRING_TASK)
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("together"))
        .join(code_counts.toDF("code_a", "with_a"), "code_a")
        .join(code_counts.toDF("code_b", "with_b"), "code_b")
        .withColumn("lift", F.expr("together / with_a / with_b") * encounter_count)
        .select("code_a", "code_b", "together", "with_a", "with_b", "lift")
    )


def mine_frequent_category_sets(
    outcomes: DataFrame,
    diagnoses: DataFrame,
    min_stays: int = 5,
    support_divisor: int = 1000,
) -> DataFrame:
    """Mine frequent itemsets of diagnosis categories, of any size.

    An itemset must occur in at least ``min_stays`` stays and ``1 / support_divisor`` of all stays.
    Each pass extends only the frequent itemsets, by one category. Stays are represented as weighted
    *projections*: a prefix itemset that they contain, and their categories that sort after it.
    Unlike FP-growth, this counts each itemset's readmitted stays in the same pass.
    """
    stays, stay_count = materialise_and_count(
        outcomes.select("encounter_id", "is_readmitted")
    )
    min_support = max(min_stays, math.ceil(stay_count / support_divisor))
    count_aggs = [
        F.sum("stays").alias("stays"),
        F.sum("readmitted").alias("readmitted"),
    ]
    categorised = diagnoses.withColumn(
        "diagnosis_code", diagnosis_category("diagnosis_code")
    )
    projections = stays.join(code_sets(categorised), "encounter_id").selectExpr(
        "CAST(array() AS array<string>) AS categories",
        "codes AS rest",
        "1 AS stays",
        "int(is_readmitted) AS readmitted",
    )

    itemsets_by_size = []
    while True:
        candidates = (
            materialise(projections.groupBy("categories", "rest").agg(*count_aggs))
            .select("*", F.posexplode("rest").alias("position", "category"))
            .selectExpr(
                "array_append(categories, category) AS categories",
                "slice(rest, position + 2, size(rest)) AS rest",
                "stays",
                "readmitted",
            )
        )
        frequent_itemsets, itemset_count = materialise_and_count(
            candidates.groupBy("categories")
            .agg(*count_aggs)
            .filter(F.col("stays") >= min_support)
        )
        itemsets_by_size.append(frequent_itemsets)
        # Apriori property: a frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if itemset_count <= len(itemsets_by_size):
            return union_all(itemsets_by_size)
        projections = candidates.filter("size(rest) > 0").join(
            broadcast_if_small(frequent_itemsets, itemset_count),
            "categories",
            "left_semi",
        )


def mine_frequent_sequences(
    stays: DataFrame,
    diagnoses: DataFrame,
    max_length: int = 4,
    min_patients: int = 2,
    support_divisor: int = 2000,
) -> DataFrame:
    """Mine frequent sequences of primary diagnosis categories across patients, allowing gaps.

    Only the earliest completion time is kept for each patient and frequent path, so the work per
    patient scales with the number of frequent paths rather than the number of stays.
    """
    patient_count = stays.select("patient_key").distinct().count()
    min_support = max(min_patients, math.ceil(patient_count / support_divisor))

    def find_frequent_values(df: DataFrame, column: str) -> tuple[DataFrame, int]:
        support_counts = df.groupBy(column).agg(F.count("*").alias("patients"))
        return materialise_and_count(
            support_counts.filter(F.col("patients") >= min_support)
        )

    visits = materialise(
        stays.join(primary_diagnosis_codes(diagnoses), "encounter_id")
        .select(
            "patient_key",
            diagnosis_category("lead_code").alias("category"),
            "admission_date",
        )
        .withColumnRenamed("admission_date", "at")
        .distinct()
    )
    category_spans = visits.groupBy("patient_key", "category").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )
    frequent_categories = broadcast_if_small(
        *find_frequent_values(category_spans, "category")
    )
    category_spans = materialise(
        category_spans.join(frequent_categories, "category", "left_semi")
    )

    paths_by_length = []
    prefixes = category_spans.selectExpr(
        "patient_key", "array(category) AS path", "first_at AS at"
    )
    for length in range(2, max_length + 1):
        candidates = (
            salted_join(
                prefixes,
                category_spans,
                ["patient_key"],
                max_rows=ROWS_PER_PAIRING_TASK,
            )
            .filter("last_at > at")
            .selectExpr(
                "patient_key", "array_append(path, category) AS path", "category", "at"
            )
        )
        frequent_paths, path_count = find_frequent_values(candidates, "path")
        paths_by_length.append(frequent_paths)
        if length == max_length or not path_count:
            break
        extended_paths = aggregate_as_of(
            materialise(
                candidates.join(
                    broadcast_if_small(frequent_paths, path_count), "path", "left_semi"
                )
            ),
            visits,
            ["patient_key", "category"],
            "at",
            hot=find_hot_patients(visits),
            next_at=following_aggregate(F.min, F.col("at")),
        )
        prefixes = materialise(
            extended_paths.selectExpr("patient_key", "path", "next_at AS at")
        )
    return union_all(paths_by_length)
