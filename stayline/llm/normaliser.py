"""SentencePiece character and whitespace normalisation, the model's first transducer.

The transducer is deterministic, so composing it with a text yields a single path: the normalised
text. The output represents the word marker as a plain space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.llm.buffers import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    gather,
)
from stayline.llm.symbols import SymbolMatcher, leftmost_matches

WORD_MARKER = "▁"


@dataclass(frozen=True)
class CharacterMap:
    """Normalisation rules, such as NFKC, in the precompiled format used by model files.

    ``units`` is a double-array trie of rule inputs. Each unit packs its incoming byte label, a
    terminal flag and an XOR offset to its children. A rule's leaf unit holds the offset of its
    null-terminated replacement in ``outputs``.
    """

    units: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, blob: bytes) -> CharacterMap:
        """Parse a model's precompiled rules."""
        trie_end = 4 + int.from_bytes(blob[:4], "little")
        return cls(
            np.frombuffer(blob[4:trie_end], "<u4"),
            np.frombuffer(blob[trie_end:], np.uint8),
        )

    def _children(self, states: np.ndarray) -> np.ndarray:
        units = self.units[states]
        return states ^ (units >> 10 << ((units & 0x200) >> 6))

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input length and output offset of the longest rule matching at each byte."""
        lengths, output_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero((data & 0xC0 != 0x80) & (data != 0))
        states = self._children(np.zeros(1, np.uint32))
        depth = 0
        while len(starts):
            next_bytes = data.take(starts + depth, mode="clip")
            states = states ^ next_bytes
            has_transition = self.units[states] & 0x800000FF == next_bytes
            starts = starts[has_transition]
            states = states[has_transition]
            depth = depth + 1
            in_bounds = (
                starts + depth <= offsets[np.searchsorted(offsets, starts, "right")]
            )
            starts = starts[in_bounds]
            states = states[in_bounds]
            is_terminal = self.units[states] & 0x100 != 0
            states = self._children(states)
            lengths[starts[is_terminal]] = depth
            output_offsets[starts[is_terminal]] = (
                self.units[states[is_terminal]] & 0x7FFFFFFF
            )
        return lengths, output_offsets

    def apply(self, texts: pa.Array, protected: SymbolMatcher | None) -> pa.Array:
        """Apply the rules using leftmost-longest matching, leaving protected symbols unchanged."""
        data, offsets = flatten_bytes(texts)
        lengths, output_offsets = self._longest_rules(data, offsets)
        protected_lengths = (
            protected.lengths(data, offsets) if protected else np.zeros_like(lengths)
        )
        starts = leftmost_matches(
            np.where(protected_lengths, protected_lengths, lengths)
        )
        starts = starts[protected_lengths[starts] == 0]

        # The result interleaves unchanged text segments with rule outputs.
        boundaries = np.unique(
            np.concatenate([offsets, starts, starts + lengths[starts]])
        )
        sources = boundaries[:-1].copy()
        sizes = np.diff(boundaries)
        rewritten = np.searchsorted(boundaries, starts)
        terminators = np.flatnonzero(self.outputs == 0)
        sources[rewritten] = len(data) + output_offsets[starts]
        sizes[rewritten] = (
            terminators[np.searchsorted(terminators, output_offsets[starts])]
            - output_offsets[starts]
        )
        result = gather(np.append(data, self.outputs), sources, sizes)
        return to_binary_array(
            result, sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]
        ).cast("string")


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's optional character map, followed by its whitespace rules."""

    character_map: CharacterMap | None
    protected: SymbolMatcher | None
    trims_spaces: bool
    adds_space: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise texts for lexicon matching."""
        normalised = (
            self.character_map.apply(texts, self.protected)
            if self.character_map
            else texts
        )
        if self.trims_spaces:
            normalised = pc.ascii_ltrim(
                pc.replace_substring_regex(normalised, "  +", " "), " "
            )
        normalised = pc.replace_substring(normalised, WORD_MARKER, " ")
        if self.adds_space:
            prefixed = pc.binary_replace_slice(normalised, 0, 0, " ")
            normalised = pc.if_else(
                pc.equal(pc.binary_length(texts), 0), normalised, prefixed
            )
        return pc.ascii_rtrim(normalised, " ") if self.trims_spaces else normalised

    def undo(self, piece_bytes: bytes) -> str:
        """Decode joined pieces, removing any added leading space. Invalid UTF-8 becomes U+FFFD."""
        return (
            piece_bytes.removeprefix(b" ") if self.adds_space else piece_bytes
        ).decode(errors="replace")
