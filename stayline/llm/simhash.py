"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Two documents are linked if their 64-bit fingerprints are within a small Hamming distance, and each
connected component is a cluster of near duplicates. Each hash table is keyed on the bits selected
by one mask. For any linked pair, at least one mask excludes all the differing bits, so there are no
false negatives.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split recursively,
using masks over the bits in which their members may differ, until all are within the size limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.corpus import pack_rows, doc_id, row_key, unpack_rows, text_or_empty
from stayline.operators.graphs import connected_components
from stayline.operators.joins import broadcast_if_small, salted_join
from stayline.operators.unions import union_all
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import materialise, materialise_and_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
_SHINGLES_PER_CHUNK = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash: the bits that are set in over half of its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_or_empty().cast("binary")).alias("fingerprint")


def covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Return masks extending ``parent_mask``; any ``max_distance`` free bits are excluded by one.

    Each free bit (one outside ``parent_mask``) is assigned a non-zero binary vector of length
    ``max_distance + 1``. The mask for a vector v selects the bits whose vector has an odd dot
    product with v. Since ``max_distance`` vectors cannot span the space, some v has an even dot
    product with all of them. Unit vectors are assigned first, so that every mask gains bits even
    when only a few are free.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    free_bits = [value for value in bit_values if not parent_mask & value]
    return sorted(
        {
            parent_mask
            | sum(
                value
                for index, value in enumerate(free_bits)
                if (vectors[index % len(vectors)] & vector).bit_count() % 2
            )
            for vector in vectors
        }
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Build buckets of at most ``max_bucket`` ``members``; every near-duplicate pair shares one."""
    bucket_keys, bounded_dfs = ["mask", "masked"], []
    initial_masks = F.lit(covering_masks(max_distance)).cast("array<long>")
    pending = fingerprints.withColumn("mask", F.explode(initial_masks))
    while True:
        entries = pending.selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS masked"
        )
        oversized, n_oversized = materialise_and_count(
            entries.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket)
            .select(*bucket_keys)
        )
        if not n_oversized:
            bounded_dfs.append(entries)
            break
        oversized_lookup = broadcast_if_small(oversized, n_oversized)
        bounded_dfs.append(entries.join(oversized_lookup, bucket_keys, "left_anti"))
        to_split = entries.join(oversized_lookup, bucket_keys, "left_semi").selectExpr(
            "fingerprint", "mask agreed"
        )
        refined_masks = [
            (parent_mask, mask)
            for (parent_mask,) in oversized.select("mask").distinct().collect()
            for mask in covering_masks(max_distance, parent_mask)
        ]
        masks = create_small_dataframe(
            fingerprints.sparkSession, refined_masks, "agreed long, mask long"
        )
        pending = materialise(to_split.distinct()).join(F.broadcast(masks), "agreed")
    members = F.collect_set("fingerprint").alias("members")
    buckets = union_all(bounded_dfs).groupBy(*bucket_keys).agg(members)
    return buckets.filter("size(members) > 1").select("members")


def _contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _link_members(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        left = []
        right = []
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            differing_bits = (members[indices] ^ members[indices + offset]).view(
                np.uint64
            )
            match_indices = indices[np.bitwise_count(differing_bits) <= max_distance]
            left.append(members[match_indices])
            right.append(members[match_indices + offset])
        edges = _contract_to_stars(np.concatenate(left), np.concatenate(right))
        yield pa.record_batch(list(edges), ["a", "b"])


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's connected component.

    The input must be unique on ``fingerprint``. ``max_bucket`` only affects how the work is
    partitioned. It must be at least ``2 ** max_distance``, since a bucket whose members differ in
    no more than ``max_distance`` bits cannot be split.
    """
    if max_bucket < 2**max_distance:
        raise ValueError(f"max_bucket must be at least {2**max_distance}")
    fingerprints = materialise(fingerprints)
    buckets = _build_bounded_buckets(
        fingerprints.select("fingerprint"), max_distance, max_bucket
    )
    edges = buckets.mapInArrow(
        partial(_link_members, max_distance=max_distance), "a long, b long"
    )
    # Materialise first: a retried task may emit different edges for the same components, and edges
    # from different attempts must not be mixed.
    components = connected_components(materialise(edges))
    roots = components.selectExpr("node AS fingerprint", "component AS root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Rows with duplicate or null ids are clustered by text like any others. ``component_id`` is null
    only if every id in the cluster is null. All texts with no words belong to one cluster.
    """
    doc_fingerprints = materialise(docs.select(doc_id(), fingerprint(shingle_words)))
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    clusters = materialise(
        cluster_fingerprints(distinct_fingerprints, max_distance, max_bucket)
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(clusters, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(doc_fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per cluster: the row with the smallest id, with nulls ordered last.

    Ties between different texts with the same id are broken by a hash of the text.
    """
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("nameless"), "row_key")
    distinct_fingerprints = (
        docs.select(row_key(), fingerprint(shingle_words))
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
    )
    clusters = cluster_fingerprints(distinct_fingerprints, max_distance, max_bucket)
    representative_keys = clusters.groupBy("root").agg(
        F.min("first")["row_key"].alias("row_key")
    )
    # Deduplicate before the join, so that each task shuffles at most one copy of a row.
    deduplicated = pack_rows(docs, row_key()).dropDuplicates(["row_key"])
    return unpack_rows(deduplicated.join(representative_keys, "row_key", "left_semi"))
