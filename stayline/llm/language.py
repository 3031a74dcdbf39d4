"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or a language in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance.

N-grams are one to three characters long and are extracted from lower-cased, space-padded words.
They are packed into integers, and frequency ties are broken by the packed value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.buffers import mark_run_starts, find_runs, text_slices
from stayline.llm.corpus import doc_id, text_or_empty

UNDETERMINED = "und"
PROFILE_SIZE = 1000
MAX_LANGUAGES = 500

_BITS_PER_CHARACTER = 21
_BLANK = ord(" ")
_CHARACTERS_PER_CHUNK = 1 << 18

NgramCounts = tuple[np.ndarray, np.ndarray]


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_BLANK)
    )


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    partial_counts = iter(partial_counts)
    ngrams, counts = next(partial_counts)
    for next_ngrams, next_counts in partial_counts:
        ngrams, inverse = np.unique(np.append(ngrams, next_ngrams), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, next_counts)).astype(np.int64)
    return ngrams, counts


def _count_chunk_ngrams(code_points: np.ndarray) -> NgramCounts:
    """Count the n-grams that start before the last two characters."""
    code_points = code_points.astype(np.int64)
    is_letter = code_points != _BLANK
    bigrams = code_points[:-2] << _BITS_PER_CHARACTER | code_points[1:-1]
    trigrams = bigrams << _BITS_PER_CHARACTER | code_points[2:]
    ngrams = np.concatenate(
        [
            code_points[:-2][is_letter[:-2]],
            bigrams[is_letter[:-2] | is_letter[1:-1]],
            trigrams[is_letter[1:-1]],
        ]
    )
    ngrams.sort()
    starts, counts = find_runs(mark_run_starts(ngrams))
    return ngrams[starts], counts


def _count_ngrams(text: bytes, letter_table: np.ndarray) -> NgramCounts:
    padded = f" {text.decode(errors='replace').lower()}  "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return _merge_counts(
        _count_chunk_ngrams(
            letter_table.take(code_points[start : start + _CHARACTERS_PER_CHUNK + 2])
        )
        for start in range(0, len(code_points) - 2, _CHARACTERS_PER_CHUNK)
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _merge_counts(
                _count_ngrams(b" ".join(texts[chunk].to_pylist()), letter_table)
                for chunk in text_slices(texts, _CHARACTERS_PER_CHUNK)
            )
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, ["lang", "gram", "count"])


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def _nearest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_indices = np.argsort(-counts, kind="stable")[: self.size]
        doc_ranks = np.full(len(ngrams) + 1, -1)
        doc_ranks[top_indices] = np.arange(len(top_indices))

        positions = np.searchsorted(ngrams, self.grams)
        is_shared = (doc_ranks[positions] >= 0) & (
            ngrams.take(positions, mode="clip") == self.grams
        )
        # A missing n-gram incurs the maximum penalty, ``size``; a shared one only its rank difference.
        ngram_scores = self.size - np.abs(
            doc_ranks[positions[is_shared]] - self.ranks[is_shared]
        )
        scores = np.bincount(
            self.language_numbers[is_shared], ngram_scores, len(self.languages)
        )
        return self.languages[scores.argmax()], float(scores.max()) / (
            self.size * len(top_indices)
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` (1 - distance / maximum distance).

        Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null,
        the text has no letters, or the model has no languages.
        """

        @F.arrow_udf("lang_pred string, score double")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_table = _build_letter_table()
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            for texts in batches:
                ngram_counts = (
                    _count_ngrams(value.as_py() or b"", letter_table) for value in texts
                )
                yield pa.array(
                    [self._nearest(*counts) for counts in ngram_counts], result_type
                )

        return nearest_language(text.cast("binary"))


def build_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a ranked n-gram profile for each non-null ``lang``. Rows are not deduplicated.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, to bound the model size.
    """
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    entries = (
        docs.filter(F.col("lang").isNotNull())
        .select(
            F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
        )
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
        .sort_by("gram")
    )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), size, ngrams, language_indices, ranks)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its text only."""
    predictions = docs.select(
        doc_id(), profiles.predict(text_or_empty()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")
