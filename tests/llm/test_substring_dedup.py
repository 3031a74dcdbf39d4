import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayline.llm import queries
from stayline.llm.fragments import Fragmenter
from stayline.llm.substring_dedup import (
    PartitionConfig,
    _partition_fragments,
    _find_duplicate_spans,
    remove_repeated_passages,
)
from stayline.llm.suffix_sort import sort_suffixes
from stayline.sources.scratch import materialise
from tests.llm.corpora import row_multiset, documents, random_text, sample_rows


def reference_substring_dedup(rows, width):
    """Yield (doc_id, n_bytes, removed spans, kept bytes) using an index of all byte windows."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    min_id_by_window = {}
    for i, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            min_id_by_window.setdefault(text[start : start + width], i)
    for i, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if i is not None and min_id_by_window[text[start : start + width]] < i:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield i, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_dedup_matches_reference(spark, rows, width=50, config=PartitionConfig()):
    result_rows = remove_repeated_passages(
        documents(spark, rows), width, config
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ) == Counter(reference_substring_dedup(rows, width))


@given(
    st.lists(
        st.sampled_from([b"\0" * 9, b"abababab", b"a", b"\xff", b"\0"]), min_size=60
    ),
    st.sampled_from([9, 16, 17, 50]),
)
def test_suffixes_are_sorted_within_their_groups(chunks, depth):
    data = b"".join(chunks)
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    group_sizes = np.array([1, 4, len(windows) - 5])
    sort_keys = list(zip(np.repeat([0, 1, 2], group_sizes), windows))
    suffixes = np.arange(len(windows))
    order, is_first = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, group_sizes, depth
    )
    expected = sorted(sort_keys)
    assert [sort_keys[i] for i in order] == expected and len(set(order)) == len(
        sort_keys
    )
    assert is_first.tolist() == [a != b for a, b in zip([None, *expected], expected)]


def test_sample_dedup_matches_reference(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert row_multiset(queries.repeated_passage_removal(spark, sample_dir)) == Counter(
        (
            i,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, n_bytes, spans, kept_bytes in reference_substring_dedup(rows, 50)
    )


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = random_text(1, 30)[:50]
    rows = list(
        enumerate([passage, f"<{passage}>", passage[:49], passage[:25], passage[25:]])
    )
    result_rows = (
        remove_repeated_passages(documents(spark, rows, 1)).orderBy("doc_id").collect()
    )
    assert [row.kept.decode() for row in result_rows] == [
        passage,
        "<>",
        *(text for _, text in rows[2:]),
    ]
    assert result_rows[1].removed == [(1, 51)]


def test_handles_edge_case_rows(spark):
    a, b, c = (random_text(seed, 40) for seed in range(3))
    rows = [
        (None, a),
        (9, None),
        (8, ""),
        (5, a + a),
        (5, a + a),
        (5, b + a),
        (-3, b),
        (7, c + a),
    ]
    rows += [(2**62, "é" * 40), (2**62 + 1, "x" + "é" * 30 + "è")]
    rows += [(20, "a" * 300_000), (21, "a" * 60)]
    assert_dedup_matches_reference(
        spark, [*rows, (30, random_text(9, 40_000)), (31, "x" + random_text(9, 40_000))]
    )


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (50, PartitionConfig()),
        (
            50,
            PartitionConfig(
                anchor_bytes=8, bucket_bytes=4000, fan_out=4, probe_one_in=1
            ),
        ),
        (21, PartitionConfig(anchor_bytes=20, bucket_bytes=20_000, probe_one_in=2)),
        (9, PartitionConfig()),
    ],
)
def test_deduplicates_skewed_passages_across_partition_configs(spark, width, layout):
    rng = random.Random(2)
    passages = [random_text(seed, rng.randint(1, 14)) for seed in range(25)] + [
        "ab" * 40,
        "\0" * 70,
    ]
    rows = [
        (i, "".join(rng.choices(passages, k=4)) + passages[0] + str(i))
        for i in range(200)
    ]
    assert_dedup_matches_reference(spark, rows, width, layout)


def test_fragment_partitioning_is_independent_of_row_order(spark):
    docs_df = documents(
        spark, [(i, random_text(i % 7, 60) + random_text(i, 20)) for i in range(40)], 1
    )
    texts_df = docs_df.selectExpr("doc_id", "0L AS variant", "binary(text) AS text")
    config = PartitionConfig(bucket_bytes=4000, fan_out=3)
    ascending_result, descending_result = (
        row_multiset(
            _partition_fragments(
                materialise(texts_df.sortWithinPartitions(order)),
                Fragmenter(50, 16),
                config,
                9,
            )
        )
        for order in (texts_df.doc_id.asc(), texts_df.doc_id.desc())
    )
    assert ascending_result == descending_result


def test_duplicate_span_plan_has_two_shuffles(spark, capsys):
    texts_df = spark.range(9).selectExpr(
        "id AS doc_id", "0L AS variant", "binary('a') AS text"
    )
    _find_duplicate_spans(texts_df, 50, PartitionConfig()).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
