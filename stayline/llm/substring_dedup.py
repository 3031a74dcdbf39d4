"""Exact substring deduplication: use suffix arrays to remove passages seen in an earlier document.

A suffix array of the whole corpus would not fit on one machine. However, only suffixes with the
same first ``min_bytes`` bytes matter here, and those share an anchor (see ``fragments``). Fragments
are therefore shuffled into buckets by anchor, and each anchor gets its own suffix array (see
``suffix_sort``), in which equal windows are adjacent. Hashes are only used to partition and
prefilter the data; every match is confirmed by comparing bytes.

No task writes to more than ``fan_out`` buckets, since small batches compress poorly, so a large
corpus is partitioned in several passes. Each pass deduplicates identical fragments, so a bucket
receives at most about ``fan_out`` copies of a passage, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.buffers import (
    bounded_slices,
    sizes_to_offsets,
    mark_run_starts,
    flatten_bytes,
    concat_ranges,
    find_runs,
    text_slices,
)
from stayline.llm.corpus import doc_id, text_or_empty
from stayline.llm.fragments import (
    FRAGMENT_BATCH_SCHEMA,
    Fragmenter,
    Fragments,
    hash_byte_ranges,
)
from stayline.llm.suffix_sort import sort_suffixes
from stayline.operators.joins import prepare_lookup
from stayline.sources.scratch import store

MIN_BYTES = 50
MAX_HOT_ANCHORS = 1_000_000

_SUFFIXES_PER_CHUNK = 1 << 16
_TEXT_BYTES_PER_CHUNK = 4 << 20
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect performance only, never the results.

    A bucket holds about ``bucket_bytes`` of fragments, and a task needs ten times that in memory.
    Longer anchors reduce skew but make the shuffle larger. One document in ``probe_one_in`` is
    sampled up front to detect hot anchors: those that would fill a quarter of a bucket.
    """

    anchor_bytes: int = 16
    bucket_bytes: int = 16 << 20
    fan_out: int = 512
    probe_one_in: int = 128


def _iter_fragment_batches(
    batches: Iterator[pa.RecordBatch], fragmenter: Fragmenter, target_bytes: int
) -> Iterator[Fragments]:
    """Yield the fragments of all documents in batches of about ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for fragments in fragmenter.cut(batch):
            buffer.append(fragments)
            buffered_bytes += int(fragments.places["length"].sum())
            if buffered_bytes >= target_bytes:
                buffer = [Fragments.concatenate(buffer)]
                buffered_bytes = 0
                yield buffer.pop()
    if buffered_bytes:
        yield Fragments.concatenate(buffer)


def _find_hot_anchors(
    texts: DataFrame, fragmenter: Fragmenter, layout: PartitionConfig
) -> np.ndarray:
    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in _iter_fragment_batches(
            batches, fragmenter, layout.bucket_bytes
        ):
            anchors, counts = np.unique(
                fragmenter.routes(fragments.combined()), return_counts=True
            )
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "fragments": counts}
            )

    hot_threshold = (
        layout.bucket_bytes / 4 / fragmenter.window_bytes / layout.probe_one_in
    )
    hot_anchors = (
        texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(layout.probe_one_in)) == 0)
        .mapInArrow(count_anchors, "anchor long, fragments long")
        .groupBy("anchor")
        .agg(F.sum("fragments").alias("fragments"))
        .filter(F.col("fragments") > hot_threshold)
        .orderBy(F.desc("fragments"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _partition_fragments(
    texts: DataFrame, fragmenter: Fragmenter, layout: PartitionConfig, n_buckets: int
) -> DataFrame:
    """Partition the fragments of all texts into ``n_buckets`` buckets.

    The contents of a fragment batch depend on the order of a task's input. The input is sorted so
    that a task recomputed after a failure emits identical batches.
    """
    buckets_per_pass = [n_buckets]
    while buckets_per_pass[0] > layout.fan_out:
        buckets_per_pass.insert(0, math.ceil(buckets_per_pass[0] / layout.fan_out))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragment_batches = _iter_fragment_batches(
            batches, fragmenter, layout.bucket_bytes
        )
        yield from map(
            partial(fragmenter.deal, n_buckets=buckets_per_pass[0]), fragment_batches
        )
        # The Python worker is reused across tasks and would otherwise retain this memory.
        pa.default_memory_pool().release_unused()

    def refine_buckets(bucketed: DataFrame, n_coarse: int, n_fine: int) -> DataFrame:
        def split_bucket(group: pa.Table) -> pa.Table:
            sorted_group = group.sort_by(
                [(name, "ascending") for name in group.column_names]
            )
            return pa.table(
                fragmenter.deal(Fragments.from_parcels(sorted_group), n_fine)
            )

        salt = F.pmod(F.xxhash64("places"), F.lit(math.ceil(n_buckets / n_coarse)))
        return bucketed.groupBy("bucket", salt).applyInArrow(
            split_bucket, FRAGMENT_BATCH_SCHEMA
        )

    bucketed = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        assign_buckets, FRAGMENT_BATCH_SCHEMA
    )
    for n_coarse, n_fine in zip(buckets_per_pass, buckets_per_pass[1:]):
        bucketed = refine_buckets(bucketed, n_coarse, n_fine)
    return bucketed


def _find_candidate_texts(fragments: Fragments, fragmenter: Fragmenter) -> np.ndarray:
    """Return the indices of the texts that may share a window with another text.

    At least half of a window's non-anchor bytes lie on one side of its anchor. A text can therefore
    only share a window if it shares its anchor plus that many bytes either before or after it.
    """
    data, bounds = flatten_bytes(fragments.texts)
    anchor_starts = bounds[:-1] + fragments.of_texts("anchor_at")
    context_bytes = math.ceil((fragmenter.window_bytes - fragmenter.anchor_bytes) / 2)
    length = fragmenter.anchor_bytes + context_bytes
    is_candidate = np.zeros(len(anchor_starts), bool)
    for starts in (anchor_starts - context_bytes, anchor_starts):
        text_indices = np.flatnonzero(
            (starts >= bounds[:-1]) & (starts + length <= bounds[1:])
        )
        hashes = hash_byte_ranges(data, starts[text_indices], length)
        order = np.argsort(hashes)
        duplicate_positions = np.flatnonzero(~mark_run_starts(hashes[order]))
        is_candidate[
            text_indices[order[np.append(duplicate_positions, duplicate_positions - 1)]]
        ] = True
    return np.flatnonzero(is_candidate)


def _find_duplicate_windows(
    fragments: Fragments, fragmenter: Fragmenter
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, offsets and window counts for window runs seen in an earlier document."""
    data, bounds = flatten_bytes(fragments.texts)
    doc_ids = fragments.of_texts("doc_id")
    partition_keys = fragmenter.routes(fragments)
    candidates = _find_candidate_texts(fragments, fragmenter)
    candidates = candidates[np.argsort(partition_keys[candidates])]
    window_counts = np.diff(bounds)[candidates] - fragmenter.window_bytes + 1
    group_text_offsets = np.append(
        np.flatnonzero(mark_run_starts(partition_keys[candidates])), len(candidates)
    )
    group_window_offsets = sizes_to_offsets(window_counts)[group_text_offsets]
    group_sizes = np.diff(group_window_offsets)

    for groups in bounded_slices(group_window_offsets, _SUFFIXES_PER_CHUNK):
        chunk = slice(group_text_offsets[groups.start], group_text_offsets[groups.stop])
        text_indices = np.repeat(candidates[chunk], window_counts[chunk])
        suffixes = concat_ranges(bounds[candidates[chunk]], window_counts[chunk])
        order, is_run_start = sort_suffixes(
            data, suffixes, group_sizes[groups], fragmenter.window_bytes
        )

        suffix_doc_ids, (starts, sizes) = doc_ids[text_indices[order]], find_runs(
            is_run_start
        )
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = suffix_doc_ids > np.repeat(
            np.minimum.reduceat(suffix_doc_ids, starts), sizes
        )
        text_indices = text_indices[is_duplicate]
        suffixes = suffixes[is_duplicate]
        run_starts, run_lengths = find_runs(
            mark_run_starts(suffixes - np.arange(len(suffixes)))
        )
        yield text_indices[run_starts], suffixes[run_starts] - bounds[
            text_indices[run_starts]
        ], run_lengths


def _search_bucket(bucket: pa.Table, fragmenter: Fragmenter) -> pa.Table:
    """Return the spans to remove, each with its start and end packed into one long."""
    fragments = Fragments.from_parcels(bucket)
    location_starts, n_locations = find_runs(mark_run_starts(fragments.text_numbers))
    duplicate_locations = [fragments.repeats]
    for text_indices, offsets, window_counts in _find_duplicate_windows(
        fragments, fragmenter
    ):
        locations = fragments.places.take(
            concat_ranges(location_starts[text_indices], n_locations[text_indices])
        )
        locations["start"] += np.repeat(offsets, n_locations[text_indices])
        locations["length"] = np.repeat(
            window_counts + fragmenter.window_bytes - 1, n_locations[text_indices]
        )
        duplicate_locations.append(locations)
    locations = np.concatenate(duplicate_locations)
    starts = locations["start"].astype(np.int64)
    keys = {
        name: np.ascontiguousarray(locations[name]) for name in ("doc_id", "variant")
    }
    return pa.table({**keys, "stretch": starts << 32 | starts + locations["length"]})


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, layout: PartitionConfig
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and unmerged spans (``stretches``) for texts with matches."""
    spark, fragmenter = texts.sparkSession, Fragmenter(
        min_bytes, min(layout.anchor_bytes, min_bytes)
    )
    fragmenter = replace(fragmenter, hot=_find_hot_anchors(texts, fragmenter, layout))
    windows_per_fragment = (min_bytes - fragmenter.anchor_bytes + 2) / 2
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragment_bytes = text_bytes * (1 + (min_bytes - 1) / windows_per_fragment)
    n_buckets = max(
        math.ceil(fragment_bytes / layout.bucket_bytes),
        min(layout.fan_out, 4 * spark.sparkContext.defaultParallelism),
    )

    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, fragmenter)

    # Buckets are similar in size, so partitioning by bucket id balances tasks better than hashing.
    max_partitions = max(
        layout.fan_out, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        _partition_fragments(texts, fragmenter, layout, n_buckets)
        .repartitionById(min(max_partitions, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(search, "doc_id long, variant long, stretch long")
        .groupBy("doc_id", "variant")
        .agg(F.collect_set("stretch").alias("stretches"))
    )


def _merge_spans(packed_spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not packed_spans.is_valid:
        return []
    sorted_spans = np.sort(packed_spans.values.to_numpy())
    starts = sorted_spans >> 32
    ends = np.maximum.accumulate(sorted_spans & 0xFFFFFFFF)
    run_starts, run_lengths = find_runs(np.append(True, starts[1:] > ends[:-1]))
    return list(
        zip(starts[run_starts].tolist(), ends[run_starts + run_lengths - 1].tolist())
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
            texts = batch["text"][chunk].to_pylist()
            spans = [
                _merge_spans(packed_spans) for packed_spans in batch["stretches"][chunk]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_bytes": list(map(len, texts)),
                    "removed": pa.array(spans, _SPANS_TYPE),
                    "kept": list(map(_remove_spans, texts, spans)),
                }
            )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``,
    ``end``) and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a character.
    Matches are computed on the original input and never cross document boundaries. Repeats within
    one text, or between rows with the same id, do not count as duplicates. Rows with a null id are
    excluded from matching.
    """
    if min_bytes < 9 or layout.anchor_bytes < 8 or layout.fan_out < 2:
        raise ValueError("min_bytes must be at least 9, anchor_bytes 8 and fan_out 2")
    duplicate_ids = docs.groupBy(doc_id()).count().filter("count > 1")
    texts = (
        docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
        .join(prepare_lookup(duplicate_ids), "doc_id", "left")
        .selectExpr("doc_id", "IF(count IS NULL, 0, xxhash64(text)) AS variant", "text")
    )
    duplicate_spans = store(
        _find_duplicate_spans(texts.filter("doc_id IS NOT NULL"), min_bytes, layout)
    )
    return texts.join(duplicate_spans, ["doc_id", "variant"], "left").mapInArrow(
        _remove_spans_from_batches,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
