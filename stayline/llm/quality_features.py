"""Encode a document as a sparse feature vector of hashed words, text statistics and metadata."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_HASHED_FEATURES = 1 << 16
BINS_PER_STATISTIC = 8
# Value of an active indicator feature, i.e. a statistic's bin or a metadata category.
INDICATOR_VALUE = 0.25

_SENTENCE_MARKS = ".,;:?'\"()-"


def _byte_values(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_CAPITALS = _byte_values(string.ascii_uppercase)
_DIGITS = _byte_values(string.digits)
_SPACES = _byte_values(string.whitespace)
_PUNCTUATION = _byte_values(_SENTENCE_MARKS)
_SYMBOLS = np.setdiff1d(_byte_values(string.punctuation), _PUNCTUATION)


class TextStatistics(NamedTuple):
    """Structural statistics of a text, independent of its meaning. All values are in [0, 1]."""

    length: float
    brevity: float
    capitals: float
    digits: float
    spaces: float
    punctuation: float
    symbols: float
    short_words: float
    repeated_words: float
    commonest_word: float
    repeated_word_pairs: float
    lines_per_word: float
    repeated_lines: float
    finished_lines: float


_NUM_STATISTICS = len(TextStatistics._fields)
_BIN_OFFSET = 1 + _NUM_STATISTICS
_HASHED_OFFSET = _BIN_OFFSET + _NUM_STATISTICS * BINS_PER_STATISTIC
NUM_FEATURES = _HASHED_OFFSET + NUM_HASHED_FEATURES


def _compute_text_statistics(
    text: bytes, words: list[bytes], word_counts: Counter[bytes]
) -> TextStatistics:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    return TextStatistics(
        length=min(1.0, math.log2(1 + len(text)) / 20),
        brevity=1 / n_words,
        capitals=byte_freqs[_CAPITALS].sum(),
        digits=byte_freqs[_DIGITS].sum(),
        spaces=byte_freqs[_SPACES].sum(),
        punctuation=byte_freqs[_PUNCTUATION].sum(),
        symbols=byte_freqs[_SYMBOLS].sum(),
        short_words=sum(n for word, n in word_counts.items() if len(word) <= 3)
        / n_words,
        repeated_words=(len(words) - len(word_counts)) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        repeated_word_pairs=(n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
        lines_per_word=len(lines) / n_words,
        repeated_lines=(len(lines) - len(set(lines))) / n_lines,
        finished_lines=sum(line.endswith((b".", b"?", b'"')) for line in lines)
        / n_lines,
    )


def extract_document_features(
    text: bytes, metadata_hashes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's sparse feature vector as unique indices and their values.

    Feature 0 is the bias. Each statistic is square-root transformed to spread out small ratios, then
    included both as a value and as a one-hot bin. Words are weighted by the square root of their
    relative frequency.
    """
    words = text.lower().split()
    word_counts = Counter(words)
    statistics = np.sqrt(_compute_text_statistics(text, words, word_counts))
    bins = np.minimum(statistics * BINS_PER_STATISTIC, BINS_PER_STATISTIC - 1).astype(
        int
    )

    hashes = np.array([*map(zlib.crc32, word_counts), *metadata_hashes], np.int64)
    word_freqs = np.fromiter(word_counts.values(), float, len(word_counts)) / max(
        1, len(words)
    )
    buckets, inverse = np.unique(hashes % NUM_HASHED_FEATURES, return_inverse=True)
    squared_values = np.bincount(
        inverse, np.append(word_freqs, [INDICATOR_VALUE**2] * len(metadata_hashes))
    )

    indices = [
        np.arange(_BIN_OFFSET),
        _BIN_OFFSET + np.arange(_NUM_STATISTICS) * BINS_PER_STATISTIC + bins,
        _HASHED_OFFSET + buckets,
    ]
    values = [
        [1.0],
        statistics,
        np.full(_NUM_STATISTICS, INDICATOR_VALUE),
        np.sqrt(squared_values),
    ]
    return np.concatenate(indices, dtype=np.int32), np.concatenate(
        values, dtype=np.float32
    )
