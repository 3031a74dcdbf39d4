"""Split texts into fragments and partition them so that identical windows share a bucket.

A *window* is a fixed-length byte string. Its *anchor* (minimiser) is its substring of length
``anchor_bytes`` with the smallest hash, so identical windows have identical anchors. Adjacent windows
usually share an anchor and form one *fragment*, which is far smaller than its separate windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from stayline.llm.buffers import (
    to_binary_array,
    sizes_to_offsets,
    mark_run_starts,
    flatten_bytes,
    gather,
    find_runs,
)

# A byte range in a document. ``variant`` distinguishes different texts with the same id.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("anchor_at", "i4"),
    ]
)
FRAGMENT_BATCH_SCHEMA = "bucket int, texts binary, places binary, repeats binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_BYTES_PER_CHUNK = 1 << 16
_COMPRESSION_LEVEL = 3


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start. ``length`` must be at least 8."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=1)
    hashes = words[starts] * _HASH_MULTIPLIER
    for offset in range(8, length, 8):
        hashes ^= hashes >> _HALF_WORD_BITS
        hashes += words[min(offset, length - 8) :][starts]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def merge_adjacent_locations(locations: np.ndarray) -> np.ndarray:
    """Merge each location into the previous one if it continues that byte range."""
    starts = locations["start"]
    ends = locations["start"] + locations["length"]
    is_run_start = mark_run_starts(locations["doc_id"]) | mark_run_starts(
        locations["variant"]
    )
    is_run_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    run_starts, run_lengths = find_runs(is_run_start)
    merged = locations.take(run_starts)
    merged["length"] = ends[run_starts + run_lengths - 1] - merged["start"]
    return merged


class Fragments(NamedTuple):
    """Fragment ``texts``, their locations (``places``) and the text index of each location.

    ``repeats`` holds the locations already known to duplicate text in an earlier document.
    """

    texts: pa.Array
    places: np.ndarray
    text_numbers: np.ndarray
    repeats: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence[Fragments]) -> Fragments:
        """Concatenate fragment collections, offsetting their text indices."""
        texts, locations, text_indices, duplicates = zip(*parts)
        offsets = sizes_to_offsets([len(part_texts) for part_texts in texts])
        return cls(
            pa.concat_arrays(texts),
            np.frombuffer(b"".join(locations), LOCATION_DTYPE),
            np.concatenate(
                [indices + offset for indices, offset in zip(text_indices, offsets)]
            ),
            np.frombuffer(b"".join(duplicates), LOCATION_DTYPE),
        )

    def of_texts(self, field_name: str) -> np.ndarray:
        """Return a location field for each text. It must be equal across that text's locations."""
        values = np.empty(len(self.texts), LOCATION_DTYPE[field_name])
        values[self.text_numbers] = self.places[field_name]
        return values

    def combined(self) -> Fragments:
        """Deduplicate texts, moving locations outside each one's earliest document to ``repeats``."""
        encoded = self.texts.dictionary_encode()
        text_indices = encoded.indices.to_numpy()[self.text_numbers]
        doc_ids = self.places["doc_id"]
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_indices, np.ascontiguousarray(doc_ids))
        is_duplicate = doc_ids > min_doc_ids[text_indices]
        duplicates = np.append(
            self.repeats, merge_adjacent_locations(self.places.compress(is_duplicate))
        )
        return Fragments(
            encoded.dictionary,
            self.places.compress(~is_duplicate),
            text_indices[~is_duplicate],
            duplicates,
        )

    def parcels(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialise the fragments into one compressed row per bucket, given each text's bucket.

        Each text is stored once, with its first location; its other locations follow with length 0.
        Locations are byte-transposed before compression, as most byte columns are nearly constant.
        """
        order = np.argsort(
            buckets[self.text_numbers] * len(self.texts) + self.text_numbers
        )
        locations = self.places.take(order)
        text_indices = self.text_numbers[order]
        has_text = mark_run_starts(text_indices)
        locations["length"] *= has_text
        data, _ = flatten_bytes(self.texts.take(text_indices[has_text]))
        bucket_starts, _ = find_runs(mark_run_starts(buckets[text_indices]))
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress

        def encode_locations(parts: list[np.ndarray]) -> list[bytes]:
            matrices = (
                part.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize)
                for part in parts
            )
            return [compress(matrix.T.tobytes()) for matrix in matrices]

        texts = np.split(data, sizes_to_offsets(locations["length"])[bucket_starts[1:]])
        return pa.record_batch(
            {
                "bucket": buckets[text_indices[bucket_starts]].astype(np.int32),
                "texts": [compress(part) for part in texts],
                "places": encode_locations(np.split(locations, bucket_starts[1:])),
                "repeats": encode_locations(
                    np.array_split(self.repeats, len(bucket_starts))
                ),
            }
        )

    @classmethod
    def from_parcels(cls, table: pa.Table) -> Fragments:
        """Deserialise rows produced by ``parcels``, with locations in the order of their texts."""
        decompress = zstandard.ZstdDecompressor().decompress

        def decompress_column(column: str) -> list[np.ndarray]:
            return [
                np.frombuffer(decompress(blob.as_buffer()), np.uint8)
                for blob in table[column]
            ]

        def decode_locations(column: str) -> np.ndarray:
            byte_columns = np.hstack(
                [
                    part.reshape(LOCATION_DTYPE.itemsize, -1)
                    for part in decompress_column(column)
                ]
            )
            return byte_columns.T.flatten().view(LOCATION_DTYPE)

        locations = decode_locations("places")
        has_text = locations["length"] > 0
        lengths = locations["length"][has_text]
        text_indices = np.cumsum(has_text) - 1
        locations["length"] = lengths[text_indices]
        texts = to_binary_array(
            np.concatenate(decompress_column("texts")), sizes_to_offsets(lengths)
        )
        return cls(texts, locations, text_indices, decode_locations("repeats"))


@dataclass(frozen=True)
class Fragmenter:
    """Splits texts into fragments and assigns them to buckets.

    A ``hot`` anchor is too frequent for a single bucket. To avoid skew, each of its windows becomes
    a separate fragment and is partitioned by a hash of the whole window.
    """

    window_bytes: int
    anchor_bytes: int
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def _is_hot(self, anchor_hashes: np.ndarray) -> np.ndarray:
        if not len(self.hot):
            return np.zeros(len(anchor_hashes), bool)
        return (
            self.hot.take(np.searchsorted(self.hot, anchor_hashes), mode="clip")
            == anchor_hashes
        )

    def cut(self, docs: pa.RecordBatch) -> Iterator[Fragments]:
        """Yield fragments covering each window of each ``text`` once, one small chunk at a time."""
        data, bounds = flatten_bytes(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        variants = docs["variant"].to_numpy()
        for offset in range(0, len(data) - self.window_bytes + 1, _BYTES_PER_CHUNK):
            chunk = data[offset : offset + _BYTES_PER_CHUNK + self.window_bytes - 1]
            first, last = np.searchsorted(
                bounds, [offset, offset + len(chunk)], "right"
            )
            starts, lengths, anchors = self._cut_stretch(
                chunk, bounds[first:last] - offset
            )
            row_indices = np.searchsorted(bounds, starts + offset, "right") - 1
            in_bounds = starts + offset + lengths <= bounds[row_indices + 1]
            starts, lengths, anchors, row_indices = (
                x[in_bounds] for x in (starts, lengths, anchors, row_indices)
            )

            locations = np.empty(len(row_indices), LOCATION_DTYPE)
            locations["doc_id"], locations["variant"] = (
                doc_ids[row_indices],
                variants[row_indices],
            )
            locations["start"], locations["length"] = (
                starts + offset - bounds[row_indices],
                lengths,
            )
            locations["anchor_at"] = anchors - starts
            texts = to_binary_array(
                gather(chunk, starts, lengths), sizes_to_offsets(lengths)
            )
            yield Fragments(
                texts, locations, np.arange(len(row_indices)), locations[:0]
            )

    def _cut_stretch(
        self, data: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return fragment starts, lengths and anchor positions, isolating windows that span texts."""
        n_anchors = len(data) - self.anchor_bytes + 1
        hashes = hash_byte_ranges(data, slice(n_anchors), self.anchor_bytes)
        anchor_keys = hashes & ~_LOW_32_MASK | np.arange(n_anchors, dtype=np.uint64)
        minimisers = _sliding_minimum(
            anchor_keys, self.window_bytes - self.anchor_bytes + 1
        )

        is_run_start = mark_run_starts(minimisers)
        boundaries = np.append(text_ends, text_ends - self.window_bytes + 1)
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimisers))]] = (
            True
        )
        starts, window_counts = find_runs(is_run_start)
        is_hot = self._is_hot(hashes[minimisers[starts] & _LOW_32_MASK])
        if is_hot.any():
            starts, window_counts = find_runs(
                is_run_start | np.repeat(is_hot, window_counts)
            )
        return (
            starts,
            window_counts + self.window_bytes - 1,
            (minimisers[starts] & _LOW_32_MASK).astype(int),
        )

    def routes(self, fragments: Fragments) -> np.ndarray:
        """Return each text's partition key, a hash that is equal for texts sharing a window."""
        data, bounds = flatten_bytes(fragments.texts)
        starts = bounds[:-1]
        partition_keys = hash_byte_ranges(
            data, starts + fragments.of_texts("anchor_at"), self.anchor_bytes
        )
        is_hot = self._is_hot(partition_keys)
        partition_keys[is_hot] = hash_byte_ranges(
            data, starts[is_hot], self.window_bytes
        )
        return partition_keys

    def deal(self, fragments: Fragments, n_buckets: int) -> pa.RecordBatch:
        """Deduplicate fragments and serialise them into ``n_buckets`` buckets.

        Buckets are equal hash ranges, so a finer partitioning subdivides a coarser one.
        """
        fragments = fragments.combined()
        # Anchor hashes are biased towards small values, so rehash them to distribute evenly.
        mixed_hashes = self.routes(fragments) * _HASH_MULTIPLIER >> _HALF_WORD_BITS
        return fragments.parcels(
            (mixed_hashes * np.uint64(n_buckets) >> _HALF_WORD_BITS).astype(np.int64)
        )
