"""Document quality classification with a factorisation machine.

The features are hashed words, text statistics and metadata. Low-rank factors capture their pairwise
interactions: for example, heavy word repetition is normal in a long text but not in a short one.

Scores depend only on text and metadata, so duplicate rows get the same score and no id is required.
Empty texts are scored like any other, and null metadata is treated as its own category.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stayline.llm import factorisation
from stayline.llm.corpus import doc_id, text_or_empty
from stayline.llm.quality_features import NUM_FEATURES, extract_document_features
from stayline.sources.scratch import materialise_and_count

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000


def _build_input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text as binary and an array of metadata hashes, bucketing numbers by magnitude."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.floor(F.asinh(docs[name]))
        return docs[name].cast("string")

    hashes = F.array(*(F.xxhash64(F.lit(name), to_category(name)) for name in metadata))
    return [
        text_or_empty().cast("binary").alias("text"),
        hashes.cast("array<long>").alias("metadata"),
    ]


def _extract_features(
    texts: pa.Array, metadata: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        extract_document_features(text.as_py(), hashes.as_py())
        for text, hashes in zip(texts, metadata)
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        indices, values = zip(*_extract_features(batch["text"], batch["metadata"]))
        columns = [batch["draw"], batch["label"], pa.array(indices), pa.array(values)]
        yield pa.record_batch(columns, ["draw", "label", "indices", "values"])


@dataclass(frozen=True)
class QualityClassifier:
    """A trained factorisation machine and the metadata columns it uses as features.

    Without training labels, ``machine`` is ``None`` and every row scores 1, so none are rejected.
    """

    machine: factorisation.FactorisationMachine | None
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row of ``docs`` is high quality. Requires no shuffle."""
        model = self.machine
        if model is None:
            return F.lit(1.0)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = [
                model.probability(*features)
                for features in _extract_features(texts, metadata)
            ]
            return pa.array(scores, pa.float64())

        return quality_score(*_build_input_columns(docs, self.metadata))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``."""
        return docs.filter(self.score(docs) >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    epochs: int = 3,
) -> QualityClassifier:
    """Train a classifier from ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Up to ``max_training_rows`` labelled documents are sampled by a hash of the id. Other label
    values and null ids are ignored, and conflicting labels resolve to 0. Rows are deduplicated by
    id, using a hash of the text and metadata as the tie-breaker.
    """
    sampled_labels, row_count = materialise_and_count(
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_training_rows)
    )
    if not row_count:
        return QualityClassifier(None, tuple(metadata))
    dedup_window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text", "metadata"))
    examples = (
        docs.select(doc_id(), *_build_input_columns(docs, metadata))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .mapInArrow(
            _build_training_examples,
            "draw long, label int, indices array<int>, values array<float>",
        )
    )
    model = factorisation.train(examples, row_count, NUM_FEATURES, rank, epochs)
    return QualityClassifier(model, tuple(metadata))
