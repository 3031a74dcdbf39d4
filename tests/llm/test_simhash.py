import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stayline.llm import queries
from stayline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicates,
)
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, documents, random_text, sample_rows


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(labels, fingerprints, max_distance):
    """Return the minimum label in each item's connected component, using pairwise Hamming distances."""
    bits = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(labels)
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_at_least_one_mask_excludes_all_differing_bits(distance):
    for matched_bits in (0, covering_masks(distance)[0]):
        masks = covering_masks(distance, matched_bits)
        for differing_bits in combinations(
            [b for b in range(64) if not matched_bits >> b & 1], distance
        ):
            assert any(
                all(not mask >> bit & 1 for bit in differing_bits) for mask in masks
            )


def test_sample_clusters_match_brute_force_reference(spark, sample_dir):
    ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    hex_fingerprints = [f"{fp:016x}" for fp in fingerprints]
    expected = zip(ids, hex_fingerprints, reference_components(ids, fingerprints, 2))
    assert sorted(
        queries.near_duplicate_classes(spark, sample_dir).collect()
    ) == sorted(expected)


def test_oversized_buckets_preserve_connected_components(spark, no_broadcasts):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 18)
    bit_flips = (rng.sample(variable_bits, rng.randint(1, 7)) for _ in range(1500))
    neighbours = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = sorted(neighbours | {-1, -2, -8, 2**63 - 1, 0})
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, max_bucket=64)
    expected = reference_components(fingerprints, fingerprints, 2)
    assert len(set(expected)) > 10
    assert sorted(row_multiset(clusters_df).elements()) == list(
        zip(fingerprints, expected)
    )


def test_handles_short_empty_and_long_texts(spark):
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one\x0cTWO",
        "a\xa0b É c d",
        "a b c d",
        random_text(1, 70_000),
    ]
    result_rows = sorted(
        near_duplicates(documents(spark, list(enumerate(texts)))).collect()
    )
    assert [row.fingerprint % 2**64 for row in result_rows] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in result_rows] == [0, 0, 0, 3, 4, 5, 6, 7]


def test_keeps_one_row_per_cluster(spark):
    long_text = random_text(1, 5000)
    other_text = random_text(2, 50)
    assert (
        plain_fingerprint(long_text) ^ plain_fingerprint(f"{long_text} end")
    ).bit_count() <= 2
    rows = [
        (4, long_text),
        (2, f"{long_text} end"),
        (2, f"{long_text} end"),
        (None, long_text),
        (4, "same id"),
    ]
    rows += [(None, other_text), (None, other_text)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert row_multiset(deduped_df) == {
        (2, f"{long_text} end"): 1,
        (4, "same id"): 1,
        (None, other_text): 1,
    }
    assert row_multiset(
        near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    ) == {
        (4, 2): 1,
        (2, 2): 2,
        (None, 2): 1,
        (4, 4): 1,
        (None, None): 2,
    }
