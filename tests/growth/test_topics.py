"""Tests that topic fitting runs one inference per distinct code set, weighted by encounter count."""

from __future__ import annotations

import numpy as np

from stayline.learning import topics
from stayline.learning.mixtures import fit_weights
from stayline.sources.frames import create_small_dataframe
from tests.rows import sorted_tuples


def test_fit_iteration_reads_each_distinct_code_set_once(spark, monkeypatch):
    diagnoses = spark.range(10_000).selectExpr(
        "string(id div 2) AS encounter_id", "string(id % 20) AS diagnosis_code"
    )
    captured_counts = []

    def spy_fit_weights(code_sets, *args):
        captured_counts.extend(sorted_tuples(code_sets.select("copies")))
        return fit_weights(code_sets, *args)

    monkeypatch.setattr(topics, "fit_weights", spy_fit_weights)
    assert topics.fit_topic_model(diagnoses, topics=3, steps=1).mixes.count() == 5000
    assert captured_counts == [(500,)] * 10


def test_weighted_code_set_is_equivalent_to_duplicate_rows(spark):
    def fit(*code_sets):
        df = create_small_dataframe(
            spark, code_sets, "features array<int>, copies bigint"
        )
        return fit_weights(df, features=4, topics=2, steps=3, smoothing=0.4, seed=0)

    weighted_fit = fit(([0, 1], 3), ([1, 2, 3], 1))
    np.testing.assert_allclose(
        weighted_fit, fit(*[([0, 1], 1)] * 3, ([1, 2, 3], 1)), rtol=1e-5
    )
