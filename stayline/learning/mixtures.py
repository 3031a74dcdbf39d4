"""Latent Dirichlet allocation by variational Bayes, for many small feature sets.

MLlib runs inference one document at a time and has no sample weights. Here each distinct set is
inferred once per iteration, and sets of equal length are batched into vectorised operations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These three values match MLlib's.
TOLERANCE = 1e-3
LEARNING_DECAY = 0.51
INITIAL_SHAPE = 100.0

MAX_INFERENCE_ITERATIONS = 10_000


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about five digits, using an asymptotic series at x + 3."""
    y = x + 2.5
    series = y + (1 / 24 - (37 / 5760) / (y * y)) / y
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _compute_topic_affinities(weights: np.ndarray) -> np.ndarray:
    """Compute each feature's affinity for each topic, scaled to a maximum of 1 per feature."""
    expected = _exp_digamma(weights) / _exp_digamma(weights.sum(axis=0))
    return (expected / expected.max(axis=1, keepdims=True)).astype(np.float32)


def _group_by_length(
    feature_sets: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and feature matrix for each distinct set length."""
    offsets = feature_sets.offsets.to_numpy()
    features = feature_sets.values.to_numpy()
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, features[offsets[rows, None] + np.arange(length)]


def _infer_concentrations(affinities: np.ndarray) -> np.ndarray:
    """Infer each set's Dirichlet parameters from affinities of shape (sets, features, topics)."""
    num_sets, _, num_topics = affinities.shape
    result = np.ones((num_sets, num_topics), np.float32)
    active_rows = np.arange(num_sets)
    current = result.copy()
    for _ in range(MAX_INFERENCE_ITERATIONS):
        mixture = _exp_digamma(current)
        scale = 1 / np.einsum("sft,st->sf", affinities, mixture)
        updated = 1 / num_topics + mixture * np.einsum("sft,sf->st", affinities, scale)
        result[active_rows] = updated
        unconverged = (
            np.einsum("st->s", np.abs(updated - current)) > TOLERANCE * num_topics
        )
        active_rows = active_rows[unconverged]
        current = updated[unconverged]
        affinities = affinities[unconverged]
        if not len(active_rows):
            break
    return result


def _compute_expected_counts(
    feature_sets: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Compute expected feature-topic counts over all sets, weighted by ``copies``."""
    shape = weights.shape
    broadcast_affinities = feature_sets.sparkSession.sparkContext.broadcast(
        _compute_topic_affinities(weights)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            frequencies = batch["copies"].to_numpy()
            for rows, features in _group_by_length(batch["features"]):
                responsibilities = broadcast_affinities.value[features]
                responsibilities *= _exp_digamma(
                    _infer_concentrations(responsibilities)
                )[:, None]
                scale = frequencies[rows, None] / responsibilities.sum(axis=2)
                np.add.at(counts, features, responsibilities * scale[:, :, None])
        feature_ids = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [feature_ids, *counts[feature_ids].T], ["feature", *topic_cols]
        )

    topic_cols = [f"topic{index}" for index in range(shape[1])]
    schema = ", ".join(["feature bigint", *(f"{topic} double" for topic in topic_cols)])
    totals = (
        feature_sets.mapInArrow(count_partition, schema)
        .groupBy("feature")
        .sum(*topic_cols)
        .toArrow()
    )
    broadcast_affinities.destroy()
    feature_ids, *topic_counts = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(shape)
    counts[feature_ids] = np.column_stack(topic_counts)
    return counts


def fit_weights(
    feature_sets: DataFrame,
    features: int,
    topics: int,
    steps: int,
    smoothing: float,
    seed: int,
) -> np.ndarray:
    """Fit feature-topic weights from a stored DataFrame of ``features`` and ``copies``."""
    weights = np.random.default_rng(seed % 2**64).gamma(
        INITIAL_SHAPE, 1 / INITIAL_SHAPE, (features, topics)
    )
    for step in range(1, steps + 1):
        learning_rate = (1 + step) ** -LEARNING_DECAY
        weights += learning_rate * (
            _compute_expected_counts(feature_sets, weights) + smoothing - weights
        )
    return weights


def infer_topic_mixtures(encounters: DataFrame, weights: np.ndarray) -> DataFrame:
    """Infer a ``topic_mix``, summing to 1, for each ``encounter_id`` from its ``features``."""
    num_topics = weights.shape[1]
    broadcast_affinities = encounters.sparkSession.sparkContext.broadcast(
        _compute_topic_affinities(weights)
    )

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures = np.empty((batch.num_rows, num_topics))
            for rows, features in _group_by_length(batch["features"]):
                mixtures[rows] = _infer_concentrations(
                    broadcast_affinities.value[features]
                )
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * num_topics
            mixture_array = pa.ListArray.from_arrays(offsets, mixtures.ravel())
            yield pa.record_batch(
                {"encounter_id": batch["encounter_id"], "topic_mix": mixture_array}
            )

    id_type = encounters.schema["encounter_id"].dataType.simpleString()
    return encounters.mapInArrow(
        infer_partition, f"encounter_id {id_type}, topic_mix array<double>"
    )
