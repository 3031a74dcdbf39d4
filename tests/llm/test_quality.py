import math
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.llm import factorisation, queries
from stayline.llm.corpus import read_table
from stayline.llm.quality import train_quality_classifier
from stayline.llm.quality_features import NUM_FEATURES, extract_document_features
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, documents, random_text, sample_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(3)
    parameters = rng.normal(0, 0.3, (20, 5)).astype(np.float32)
    indices = np.array([2, 5, 7, 11, 19])
    values = rng.random(5).astype(np.float32)
    logit = parameters[indices, 0] @ values + sum(
        parameters[i, 1:] @ parameters[j, 1:] * x * y
        for (i, x), (j, y) in combinations(zip(indices, values), 2)
    )
    probability = factorisation.FactorisationMachine(parameters).probability(
        indices, values
    )
    assert probability == pytest.approx(1 / (1 + math.exp(-logit)), abs=1e-6)


def test_factorisation_machine_learns_xor(spark):
    cases = [([0, 1, 3], 1), ([0, 2, 4], 1), ([0, 1, 4], 0), ([0, 2, 3], 0)]
    rows = [
        (i // 4, indices, [1.0] * 3, label)
        for i, (indices, label) in enumerate(cases * 1000)
    ]
    schema = "draw long, indices array<int>, values array<float>, label int"
    model = factorisation.train(
        create_small_dataframe(spark, rows, schema), len(rows), 5, rank=4, epochs=2
    )
    for indices, label in cases:
        assert model.probability(np.array(indices), np.ones(3)) == pytest.approx(
            label, abs=0.1
        )


@pytest.mark.parametrize("text", [b"", b" \n", b"x", b"\xff\x00", b"word " * 200_000])
def test_features_have_unique_indices_and_finite_values(text):
    indices, values = extract_document_features(text, [-5, 7])
    assert len(set(indices)) == len(indices) == len(values)
    assert (
        indices.min() >= 0
        and indices.max() < NUM_FEATURES
        and np.isfinite(values).all()
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(sample_rows(sample_dir, "documents", "doc_id"))
    for row in scores.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = sample_rows(sample_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        correct = [
            scores[i].predicted == q
            for i, q in labels
            if q == label and scores[i].held_out
        ]
        assert sum(correct) / len(correct) >= 0.9


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").drop("lang", "source")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert row_multiset(queries.quality_scores(spark, str(tmp_path))) == row_multiset(
        queries.quality_scores(spark, data_dir)
    )


def test_trains_with_row_limit_and_duplicate_or_invalid_labels(spark):
    rows = [
        (i, random_text(i, 60) if i % 2 else random_text(i, 60).replace(" ", "### "))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] * 2 + [
        (None, 1),
        (3, None),
        (999, 0),
        (5, 7),
    ]
    classifier = train_quality_classifier(
        documents(spark, rows),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        max_training_rows=40,
    )
    unseen_rows = [
        (None, random_text(500, 80)),
        (None, random_text(500, 80)),
        (7, random_text(501, 80).replace(" ", "### ")),
    ]
    assert row_multiset(classifier.keep_good(documents(spark, unseen_rows))) == {
        unseen_rows[0]: 2
    }


def test_training_deduplicates_rows_by_id(spark):
    rows = [(i, random_text(i, 30)) for i in range(10)] + [
        (3, "another text with the same id")
    ]
    labels_df = create_small_dataframe(
        spark, [(i, i % 2) for i in range(10)], LABELS_SCHEMA
    )
    baseline = train_quality_classifier(documents(spark, rows), labels_df)
    with_duplicates = train_quality_classifier(
        documents(spark, rows[::-1] + rows[:4] * 50, 5), labels_df
    )
    assert np.array_equal(
        baseline.machine.parameters, with_duplicates.machine.parameters
    )


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    classifier = train_quality_classifier(
        docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert classifier.keep_good(docs_df).count() == 2
