"""Topic modelling of diagnosis codes with latent Dirichlet allocation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.learning.mixtures import fit_weights, infer_topic_mixtures
from stayline.operators.skew import estimate_num_partitions
from stayline.plans.codes import code_sets
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import materialise, materialise_and_count

# Codes are hashed into this many features, which bounds the model size even with dirty codes.
NUM_FEATURES = 1 << 17
CODES_PER_TOPIC = 10
SETS_PER_TASK = 200_000

# Encounters have few codes. With MLlib's sparser default prior, a code gets stuck in the first
# topic it is assigned to, and predictions for held-out code pairs are worse.
CODE_SMOOTHING = 0.4

MIXTURE_SCHEMA = """
    encounter_id string, main_topic bigint, main_topic_share double,
    main_topic_codes array<string>, topic_mix array<double>"""
TOPIC_SCHEMA = "topic bigint, place bigint, diagnosis_code string, weight double"


class TopicModelResult(NamedTuple):
    """The topic mixture per encounter and the top codes per topic."""

    mixes: DataFrame
    themes: DataFrame


def fit_topic_model(
    diagnoses: DataFrame, topics: int = 20, steps: int = 25, seed: int = 0
) -> TopicModelResult:
    """Fit topics of co-occurring codes and infer each encounter's topic mixture.

    Topics are numbered from 1. ``topic_mix`` holds an encounter's topic proportions and sums to 1;
    ``main_topic_codes`` lists the top three codes of its dominant topic.

    Every iteration uses all encounters, and every code maps to a feature. On a hash collision,
    the feature is labelled with its most frequent code.
    """
    spark = diagnoses.sparkSession
    feature = F.pmod(F.xxhash64("diagnosis_code"), F.lit(NUM_FEATURES))
    hashed = diagnoses.select("encounter_id", feature.alias("feature"))
    vocabulary = sorted(
        value for (value,) in hashed.select("feature").distinct().collect()
    )
    if not vocabulary:
        return TopicModelResult(
            *(
                create_small_dataframe(spark, [], ddl)
                for ddl in (MIXTURE_SCHEMA, TOPIC_SCHEMA)
            )
        )

    vocabulary_df = create_small_dataframe(
        spark, list(enumerate(vocabulary)), "diagnosis_code int, feature bigint"
    )
    encoded = code_sets(hashed.join(F.broadcast(vocabulary_df), "feature"))
    documents, num_encounters = materialise_and_count(
        encoded.withColumnRenamed("codes", "features")
    )
    # Inference is CPU-intensive relative to row size, so partition across all cores. It is
    # fastest when sets of equal length are adjacent.
    num_partitions = estimate_num_partitions(spark, num_encounters, SETS_PER_TASK)
    length = F.size("features")
    feature_sets = documents.groupBy("features").agg(F.count("*").alias("copies"))
    feature_sets = materialise(
        feature_sets.repartition(
            num_partitions, F.xxhash64("features")
        ).sortWithinPartitions(length)
    )
    weights = fit_weights(
        feature_sets, len(vocabulary), topics, steps, CODE_SMOOTHING, seed
    )

    probabilities = (weights / weights.sum(axis=0)).T
    top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :CODES_PER_TOPIC]
    code_by_feature = dict(
        diagnoses.filter(
            feature.isin({vocabulary[index] for index in top_indices.flat})
        )
        .groupBy(feature)
        .agg(F.mode("diagnosis_code", deterministic=True))
        .collect()
    )
    topic_rows = [
        (
            topic + 1,
            rank,
            code_by_feature[vocabulary[index]],
            float(probabilities[topic, index]),
        )
        for topic, indices in enumerate(top_indices)
        for rank, index in enumerate(indices, start=1)
    ]
    topic_labels = [
        [code for topic, rank, code, _ in topic_rows if topic == topic_id and rank <= 3]
        for topic_id in range(1, topics + 1)
    ]
    main_topic = F.expr("array_position(topic_mix, array_max(topic_mix))")
    repartitioned = documents.repartition(
        num_partitions, "encounter_id"
    ).sortWithinPartitions(length)
    mixtures = infer_topic_mixtures(repartitioned, weights).select(
        "encounter_id",
        main_topic.alias("main_topic"),
        F.array_max("topic_mix").alias("main_topic_share"),
        F.element_at(F.lit(topic_labels), main_topic.cast("int")).alias(
            "main_topic_codes"
        ),
        "topic_mix",
    )
    return TopicModelResult(
        mixtures, create_small_dataframe(spark, topic_rows, TOPIC_SCHEMA)
    )
