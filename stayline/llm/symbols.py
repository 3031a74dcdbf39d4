"""Match a SentencePiece model's user-defined pieces, such as ``<mask>``, in texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class SymbolMatcher:
    """Matches a fixed set of literal strings, preferring the longest."""

    pattern: re.Pattern[bytes]

    @classmethod
    def compile(cls, symbols: Iterable[str]) -> SymbolMatcher | None:
        """Build a matcher for ``symbols``, or return None if there are none."""
        longest_first = sorted(
            (symbol.encode() for symbol in symbols), key=len, reverse=True
        )
        return (
            cls(re.compile(b"|".join(map(re.escape, longest_first))))
            if longest_first
            else None
        )

    def lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the length of the longest symbol starting at each byte of the texts, or 0."""
        lengths = np.zeros(len(data), np.int32)
        for start, end in pairwise(bounds.tolist()):
            while match := self.pattern.search(data.data, start, end):
                lengths[match.start()] = match.end() - match.start()
                start = match.start() + 1
        return lengths


def leftmost_matches(lengths: np.ndarray) -> np.ndarray:
    """Return the starts of the leftmost non-overlapping matches, given each byte's match length."""
    is_selected = lengths > 0
    starts = np.flatnonzero(is_selected)
    overlaps_next = starts[:-1] + lengths[starts[:-1]] > starts[1:]
    for start in starts[:-1][overlaps_next]:
        if is_selected[start]:
            is_selected[start + 1 : start + lengths[start]] = False
    return np.flatnonzero(is_selected)
