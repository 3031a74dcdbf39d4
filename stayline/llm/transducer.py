"""A SentencePiece model implemented as a cascade of weighted finite-state transducers.

The *normaliser* rewrites the input text. The *lexicon* consumes its bytes and emits pieces weighted
by their negated scores, falling back to byte pieces for out-of-vocabulary characters. Composing the
two with a text gives a lattice whose shortest path in the tropical semiring (min, +) is the encoding.

This is not sufficient for a byte-pair encoding (BPE) model, whose scores only define merge priority.
However, a sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the
encoding of its own text. BPE models therefore use a third transducer, the *merge filter*, whose
state is the previous piece and which assigns infinite cost to invalid adjacent pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayline.llm.buffers import sizes_to_offsets, flatten_bytes, concat_ranges
from stayline.llm.normaliser import Normaliser
from stayline.llm.symbols import SymbolMatcher, leftmost_matches

_CHARACTERS_PER_CHUNK = 1 << 16
_MEMO_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Arcs(NamedTuple):
    """Lattice arcs as parallel arrays of start character index, start byte offset and piece id."""

    characters: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """A double-array trie of the vocabulary, with byte fallback.

    A byte transitions from ``state`` to ``bases[state] + byte`` if the target's parent is ``state``.
    A state with an output may emit it and return to state 0.
    """

    bases: np.ndarray
    parents: np.ndarray
    outputs: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    inseparable: np.ndarray

    @classmethod
    def compile(
        cls, vocab: Mapping[str, int], byte_pieces: list[int], n_pieces: int
    ) -> Lexicon:
        """Build the trie from the ids of the normal pieces and the 256 byte pieces."""
        encoded_vocab = {text.encode(): piece for text, piece in vocab.items()}
        labels: dict[bytes, set[int]] = defaultdict(set)
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for text in encoded_vocab:
            for depth, byte in enumerate(text):
                labels[text[:depth]].add(byte)

        states, bases, size = {b"": 0}, {}, 256
        for prefix, next_bytes in sorted(labels.items()):
            base = bases[states[prefix]] = size - min(next_bytes)
            states.update({prefix + bytes([byte]): base + byte for byte in next_bytes})
            size = base + max(next_bytes) + 1
            if prefix:
                inseparable[prefix[-1], list(next_bytes)] = True

        def to_dense_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            values = np.full(size + 256, default, np.int32)
            values[list(entries)] = list(entries.values())
            return values

        character_pieces = [piece for text, piece in vocab.items() if len(text) == 1]
        return cls(
            bases=to_dense_array(bases, 0),
            parents=to_dense_array(
                {state: states[text[:-1]] for text, state in states.items() if text}, -1
            ),
            outputs=to_dense_array(
                {states[text]: piece for text, piece in encoded_vocab.items()}, -1
            ),
            is_character=np.isin(np.arange(n_pieces), character_pieces),
            byte_pieces=np.array(byte_pieces, np.int32),
            inseparable=inseparable.ravel(),
        )

    def segment_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no arc can cross, which delimit independent segments."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def compose(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> Arcs:
        """Build lattice arcs by traversing the trie from each start offset, up to its limit."""
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        is_unknown, arcs = np.ones(len(starts), bool), []
        while len(active):
            positions = starts.take(active) + len(arcs)
            targets = self.bases.take(states) + data.take(positions, mode="clip")
            is_valid = (self.parents.take(targets) == states) & (
                positions < limits.take(active)
            )
            active = active.compress(is_valid)
            states = targets.compress(is_valid)
            pieces = self.outputs.take(states)
            matched = active.compress(pieces >= 0)
            pieces = pieces.compress(pieces >= 0)
            is_unknown[matched.compress(self.is_character.take(pieces))] = False
            arcs.append(Arcs(matched, starts.take(matched), pieces))

        sizes = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], data[starts[is_unknown]], "right"
        )
        fallback_offsets = concat_ranges(starts[is_unknown], sizes)
        characters = np.flatnonzero(is_unknown).repeat(sizes)
        arcs.append(
            Arcs(characters, fallback_offsets, self.byte_pieces[data[fallback_offsets]])
        )
        return Arcs(*map(np.concatenate, zip(*arcs)))


def merge_steps(
    text: str, costs: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Run BPE on ``text``, yielding the first symbol, last symbol and merge cost before each merge.

    The lowest-cost merge is applied first, with ties going to the leftmost. The final step has
    infinite cost.
    """
    symbols = list(text)
    while True:
        pair_costs = [costs.get(a + b, math.inf) for a, b in zip(symbols, symbols[1:])]
        min_cost = min(pair_costs, default=math.inf)
        yield symbols[0], symbols[-1], min_cost
        if min_cost == math.inf:
            return
        index = pair_costs.index(min_cost)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


@dataclass(frozen=True)
class MergeFilter:
    """Accepts two adjacent pieces if BPE on their concatenation never merges across the boundary.

    The number of arcs is quadratic in the vocabulary size, so they are computed lazily from each
    piece's ``merge_steps``. The steps are stored contiguously, starting at ``first_steps[piece]``.
    """

    first_steps: np.ndarray
    first_symbols: np.ndarray
    last_symbols: np.ndarray
    step_costs: np.ndarray
    merging_pairs: np.ndarray
    pair_costs: np.ndarray

    @classmethod
    def compile(
        cls, vocab: Mapping[str, int], costs: Mapping[str, float], n_pieces: int
    ) -> tuple[MergeFilter, list[int]]:
        """Return the filter and the pieces that BPE cannot produce from their own text."""
        # Step 0 is a sentinel for byte pieces and the start of a text: its symbol never merges.
        steps = [(n_pieces, n_pieces, math.inf)]
        first_steps = np.zeros(n_pieces + 1, np.int32)
        pair_costs = {(n_pieces + 1) ** 2: math.inf}
        unreachable = []
        for text, piece in vocab.items():
            first_steps[piece] = len(steps)
            steps += [
                (vocab[first], vocab[last], cost)
                for first, last, cost in merge_steps(text, costs)
            ]
            if steps[-1][0] != piece:
                unreachable.append(piece)
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    pair_costs[
                        vocab[text[:split]] * (n_pieces + 1) + vocab[text[split:]]
                    ] = costs[text]
        columns = [*zip(*steps), *zip(*sorted(pair_costs.items()))]
        return cls(first_steps, *map(np.array, columns)), unreachable

    @staticmethod
    def new_memo() -> np.ndarray:
        """Allocate a fixed-size cache for computed arcs."""
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def accepts(
        self, left: np.ndarray, right: np.ndarray, memo: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in which the right piece may follow the left."""
        pair_keys = left.astype(np.int64) * len(self.first_steps) + right
        slots = (
            pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._stay_apart(
                left[misses], right[misses]
            )
            memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_accepted = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_steps[left]
        right = self.first_steps[right]
        while len(pending):
            pair_keys = (
                self.last_symbols[left] * len(self.first_steps)
                + self.first_symbols[right]
            )
            slots = np.searchsorted(self.merging_pairs, pair_keys)
            boundary_cost = np.where(
                self.merging_pairs[slots] == pair_keys, self.pair_costs[slots], math.inf
            )
            left_cost = self.step_costs[left]
            right_cost = self.step_costs[right]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_accepted[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_cost, right_cost) < math.inf
            )
            left = left + (left_cost <= right_cost)
            right = right + (left_cost > right_cost)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_accepted


@dataclass(frozen=True)
class Transducer:
    """The transducer cascade, with each piece's cost and byte representation.

    A model without byte fallback gets placeholder byte pieces with ids starting at ``n_pieces``.
    The user-defined pieces of a BPE model are ``frozen``: they are excluded from merges.
    """

    normaliser: Normaliser
    lexicon: Lexicon
    merge_filter: MergeFilter | None
    frozen: SymbolMatcher | None
    costs: np.ndarray
    spellings: pa.Array
    n_pieces: int
    unknown_piece: int

    def segment_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the lexicon's segment boundaries, with each frozen piece in its own segment."""
        if not self.frozen:
            return self.lexicon.segment_bounds(data, text_bounds)
        lengths = self.frozen.lengths(data, text_bounds)
        starts = leftmost_matches(lengths)
        forced_bounds = np.concatenate([text_bounds, starts, starts + lengths[starts]])
        return self.lexicon.segment_bounds(data, forced_bounds)

    def output(self, pieces: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return each text's piece ids, collapsing each placeholder run into one unknown piece."""
        is_placeholder = pieces >= self.n_pieces
        if is_placeholder.any():
            follows_placeholder = np.append(False, is_placeholder)
            follows_placeholder[bounds] = False
            keep_mask = ~(is_placeholder & follows_placeholder[:-1])
            pieces = np.where(is_placeholder, self.unknown_piece, pieces)[keep_mask]
            bounds = sizes_to_offsets(keep_mask)[bounds]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces)

    def shortest_paths(self, segments: pa.Array, memo: np.ndarray) -> pa.Array:
        """Return the pieces on each segment's shortest path; ties go to the longer last piece.

        Lattices are built one chunk of characters at a time and relaxed together byte by byte.
        Each node only needs to store its best incoming arc, because the merge filter admits just
        one path to it: the encoding of the prefix ending at that node.
        """
        data, bounds = flatten_bytes(segments)
        lengths = np.diff(flatten_bytes(self.spellings)[1])
        no_piece = len(self.costs)
        first_nodes = bounds + np.arange(len(bounds))
        distances = np.full(first_nodes[-1], math.inf)
        distances[first_nodes[:-1]] = 0
        best_pieces = np.full(first_nodes[-1], no_piece, np.int32)

        for sources, pieces in self._arcs_by_level(data, bounds):
            if self.merge_filter:
                is_accepted = self.merge_filter.accepts(
                    best_pieces.take(sources), pieces, memo
                )
                sources = sources.compress(is_accepted)
                pieces = pieces.compress(is_accepted)
            targets = sources + lengths.take(pieces)
            new_distances = distances.take(sources) + self.costs.take(pieces)
            is_shorter = new_distances < distances.take(targets)
            targets = targets.compress(is_shorter)
            distances[targets], best_pieces[targets] = (
                new_distances[is_shorter],
                pieces[is_shorter],
            )

        on_path = np.zeros(first_nodes[-1], bool)
        nodes = first_nodes[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - lengths[best_pieces[nodes]]
            nodes = nodes[best_pieces[nodes] != no_piece]
        offsets = np.append(0, np.cumsum(on_path)[first_nodes[1:] - 1])
        return pa.LargeListArray.from_arrays(offsets, best_pieces.compress(on_path))

    def _arcs_by_level(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield batches of source nodes and pieces, with at most one source node per segment."""
        character_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        for chunk_start in range(0, len(character_offsets), _CHARACTERS_PER_CHUNK):
            chunk = character_offsets[chunk_start : chunk_start + _CHARACTERS_PER_CHUNK]
            segments = np.searchsorted(bounds, chunk, "right") - 1
            arcs = self.lexicon.compose(data, chunk, bounds[segments + 1])
            levels = arcs.starts - np.maximum(bounds[segments], chunk[0]).take(
                arcs.characters
            )
            order = np.argsort(
                levels.astype(np.min_scalar_type(levels.max())), kind="stable"
            )
            sources = (arcs.starts + segments.take(arcs.characters)).take(order)
            pieces = arcs.pieces.take(order)
            for start, end in pairwise(
                np.unique(sizes_to_offsets(np.bincount(levels))).tolist()
            ):
                yield sources[start:end], pieces[start:end]
