"""Cluster patient keys that are linked by shared encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.operators.graphs import connected_components
from stayline.operators.joins import salted_join
from stayline.operators.unions import union_all
from stayline.sources.inputs import Sources
from stayline.sources.scratch import materialise, materialise_and_count

# Encounters with more patient keys than this have their links counted without a pairwise self-join.
LARGE_GROUP_SIZE = 16


def _find_shared_encounters(sources: Sources) -> DataFrame:
    """Return the patient keys of each multi-key encounter, with its ``size`` and ``smallest`` key."""
    encounter_keys = materialise(
        union_all(df.select("encounter_id", "patient_key") for df in sources).distinct()
    )
    shared_encounters = (
        encounter_keys.groupBy("encounter_id")
        .agg(F.count("*").alias("size"), F.min("patient_key").alias("smallest"))
        .filter("size > 1")
    )
    return salted_join(encounter_keys, shared_encounters, ["encounter_id"])


def _count_with_large_groups(
    key_pairs: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return partial link counts from large groups and ``key_pairs``, counting each link once.

    A key's largest group contributes its full size. Keys that belong to the same large groups share
    a membership hash (``circle``), so the links from their other groups are computed once per hash.
    """
    membership_hash = (
        "struct(bit_xor(xxhash64(encounter_id)), bit_xor(xxhash64(1, encounter_id)))"
    )
    key_summaries = materialise(
        large_groups.groupBy("patient_key")
        .agg(
            F.expr(membership_hash).alias("circle"),
            F.expr("max((size, encounter_id)) AS largest"),
        )
        .selectExpr(
            "patient_key", "circle", "largest.size", "largest.encounter_id AS largest"
        )
    )
    members = large_groups.selectExpr("encounter_id", "patient_key AS partner")
    largest_group_members = members.withColumnRenamed("encounter_id", "largest")

    other_groups = (
        key_summaries.groupBy("circle", "largest")
        .agg(F.min("patient_key").alias("patient_key"))
        .join(large_groups, "patient_key")
        .filter("encounter_id <> largest")
        .select("circle", "largest", "encounter_id")
    )
    additional_links = materialise(
        salted_join(members, other_groups, ["encounter_id"])
        .join(largest_group_members, ["largest", "partner"], "left_anti")
        .select("circle", "partner")
        .distinct()
    )
    large_group_counts = salted_join(
        key_summaries, additional_links.groupBy("circle").count(), ["circle"], "left"
    )
    small_group_links = (
        salted_join(key_pairs, key_summaries, ["patient_key"], "left")
        .join(largest_group_members, ["largest", "partner"], "left_anti")
        .join(additional_links, ["circle", "partner"], "left_anti")
    )
    return large_group_counts.selectExpr(
        "patient_key", "size + coalesce(count, 0) AS met"
    ).unionByName(small_group_links.selectExpr("patient_key", "1 AS met"))


def cluster_linked_patient_keys(
    sources: Sources, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Assign a cluster to every patient key that shares an encounter with another key.

    ``cluster_id`` is the cluster's smallest key and ``linked_keys`` counts the direct links. The
    clustering graph only has edges from each key to the smallest key of its encounter.
    """
    is_large_group = F.col("size") > large_group_size
    shared_encounters, large_group_row_count = materialise_and_count(
        _find_shared_encounters(sources), where=is_large_group
    )

    edges = shared_encounters.selectExpr("smallest AS a", "patient_key AS b").filter(
        "a <> b"
    )
    clusters = connected_components(edges).toDF("patient_key", "cluster_id")
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )

    small_groups = shared_encounters.filter(~is_large_group).select(
        "encounter_id", "patient_key"
    )
    key_pairs = (
        small_groups.join(
            small_groups.withColumnRenamed("patient_key", "partner"), "encounter_id"
        )
        .select("patient_key", "partner")
        .distinct()
    )
    if large_group_row_count:
        partial_counts = _count_with_large_groups(
            materialise(key_pairs), shared_encounters.filter(is_large_group)
        )
    else:
        partial_counts = key_pairs.selectExpr("patient_key", "1 AS met")
    # Subtract the self-link, which is counted exactly once per key.
    link_counts = partial_counts.groupBy("patient_key").agg(
        F.expr("sum(met) - 1 AS linked_keys")
    )
    return salted_join(clusters, cluster_sizes, ["cluster_id"]).join(
        link_counts, "patient_key"
    )
