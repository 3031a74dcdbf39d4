"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.sources.scratch import materialise

INIT_SCALE = 0.01
WEIGHT_DECAY = 1e-5

# AdaGrad adapts the learning rate per parameter, so rare words train as fast as common features.
LINEAR_LEARNING_RATE = 0.3
FACTOR_LEARNING_RATE = 0.05
INITIAL_ACCUMULATOR = 1e-3

MAX_SHARDS = 16
ROWS_PER_SHARD = 2_500
# Small shards get multiple passes so that every epoch has at least this many steps.
MIN_STEPS_PER_EPOCH = 1_000


class FactorisationMachine(NamedTuple):
    """A model with one row of ``parameters`` per feature: a linear weight, then latent factors.

    Examples are sparse vectors of distinct feature ``indices`` and their ``values``. A feature that
    is 1 in every example serves as the bias.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rank: int) -> FactorisationMachine:
        """Initialise zero linear weights and small random factors; zero factors get no gradient."""
        parameters = np.random.default_rng(0).normal(
            0, INIT_SCALE, (n_features, 1 + rank)
        )
        parameters[:, 0] = 0
        return cls(parameters.astype(np.float32))

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Predict the probability of label 1, in time linear in the example's feature count.

        The pairwise interaction term is computed as (square of the sum - sum of squares) / 2.
        """
        terms = self.parameters[indices] * values[:, None]
        sums = terms.sum(axis=0)
        interactions = (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum()) / 2
        return (1 + math.tanh((sums[0] + interactions) / 2)) / 2

    def gradient(
        self, indices: np.ndarray, values: np.ndarray, label: int
    ) -> np.ndarray:
        """Compute the logistic loss gradient, with weight decay, for the example's features."""
        active_params = self.parameters[indices]
        terms = active_params * values[:, None]
        logit_gradient = (terms.sum(axis=0) - terms) * values[:, None]
        logit_gradient[:, 0] = values
        return (
            self.probability(indices, values) - label
        ) * logit_gradient + WEIGHT_DECAY * active_params


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: FactorisationMachine,
    epoch: int,
    walks: int,
) -> Iterator[pa.RecordBatch]:
    model = FactorisationMachine(start.parameters.copy())
    n_examples = 0
    squared_grad_sums = np.full_like(model.parameters, INITIAL_ACCUMULATOR)
    learning_rates = np.float32(
        [LINEAR_LEARNING_RATE]
        + [FACTOR_LEARNING_RATE] * (squared_grad_sums.shape[1] - 1)
    ) / (1 + epoch)
    for batch in batches:
        examples = [
            (indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
            for indices, values, label in zip(
                batch["indices"], batch["values"], batch["label"]
            )
        ]
        for indices, values, label in examples * walks:
            gradient = model.gradient(indices, values, label)
            squared_grad_sums[indices] += np.square(gradient)
            model.parameters[indices] -= (
                learning_rates * gradient / np.sqrt(squared_grad_sums[indices])
            )
        n_examples += len(examples)
    if n_examples:
        yield pa.record_batch(
            {"seen": [n_examples], "parameters": [model.parameters.tobytes()]}
        )


def train(
    examples: DataFrame, row_count: int, n_features: int, rank: int, epochs: int
) -> FactorisationMachine:
    """Fit a model to rows of ``indices``, ``values``, ``label`` and ``draw``, a hash for shuffling.

    In each epoch, every shard trains its own copy of the model, and the parameters are averaged.
    Only parameters are collected to the driver, from at most ``MAX_SHARDS`` tasks.
    """
    n_shards = min(MAX_SHARDS, math.ceil(row_count / ROWS_PER_SHARD))
    sharded = examples.repartitionById(
        n_shards, F.pmod("draw", F.lit(n_shards)).cast("int")
    )
    sharded = materialise(sharded.sortWithinPartitions("draw"))
    model = FactorisationMachine.untrained(n_features, rank)
    n_passes = math.ceil(MIN_STEPS_PER_EPOCH / row_count)
    for epoch in range(epochs):
        train_epoch = partial(_train_shard, start=model, epoch=epoch, walks=n_passes)
        shard_results = sharded.mapInArrow(
            train_epoch, "seen long, parameters binary"
        ).collect()
        weighted_sum = sum(
            row.seen * np.frombuffer(row.parameters, np.float32)
            for row in shard_results
        )
        mean_params = weighted_sum / sum(row.seen for row in shard_results)
        model = FactorisationMachine(mean_params.reshape(n_features, 1 + rank))
    return model
