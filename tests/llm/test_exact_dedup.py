import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayline.llm.corpus import doc_id
from stayline.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
    misra_gries,
    text_digest,
)
from tests.llm.corpora import row_multiset, documents


@given(st.lists(st.lists(st.integers(0, 12), max_size=30)), st.integers(1, 6))
def test_misra_gries_undercount_is_within_error_bound(batches, counters):
    exact_counts = Counter(item for batch in batches for item in batch)
    summary = misra_gries(batches, counters)
    assert len(summary) <= counters
    error_bound = (exact_counts.total() - summary.total()) / (counters + 1)
    assert all(
        0 <= n - summary[item] <= error_bound for item, n in exact_counts.items()
    )


@given(st.lists(st.lists(st.integers(0, 8), max_size=30)), st.integers(1, 6))
def test_merged_summaries_preserve_heavy_hitters(partitions, counters):
    def get_frequent_items(counts):
        return {
            item for item, n in counts.items() if n > counts.total() // (counters + 1)
        }

    merged = sum(
        (misra_gries([items[:9], items[9:]], counters) for items in partitions),
        Counter(),
    )
    assert get_frequent_items(
        sum(map(Counter, partitions), Counter())
    ) <= get_frequent_items(merged)


def test_only_ascii_case_is_ignored_and_null_equals_empty(spark):
    rows = [(1, "Äb"), (2, "ÄB"), (3, "äb"), (4, None), (5, ""), (6, "äb ")]
    result_df = exact_duplicates(documents(spark, rows))
    assert sorted(
        row_multiset(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]
    digest = hashlib.sha256("Äb".encode()).hexdigest()
    assert result_df.filter("doc_id = 2").first().text_sha256 == digest


def _skewed_rows():
    rng = random.Random(1)
    return [
        (i, "hot" if i % 3 == 0 else f"text {rng.randrange(150)}") for i in range(600)
    ]


def test_finds_heavy_hitter_with_exact_count(spark):
    digests_df = documents(spark, _skewed_rows(), 5).select(doc_id(), text_digest())
    assert row_multiset(
        find_heavy_hitters(digests_df, 600, counters=4), "keep_id", "group_size"
    ) == {(597, 200): 1}


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_results_are_independent_of_number_of_counters(spark, counters):
    rows = _skewed_rows()
    keep_ids = {text: i for i, text in rows}
    group_sizes = Counter(text for _, text in rows)
    docs_df = documents(spark, rows, 5)
    assert row_multiset(
        exact_duplicates(docs_df, counters), "doc_id", "keep_id", "group_size"
    ) == Counter((i, keep_ids[text], group_sizes[text]) for i, text in rows)
    assert row_multiset(
        drop_exact_duplicates(docs_df, counters), "text", "doc_id"
    ) == Counter(keep_ids.items())


@pytest.mark.parametrize("counters", [1, 1000])
def test_deduplicates_identical_rows_and_rows_with_null_ids(spark, counters):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    deduped_df = drop_exact_duplicates(documents(spark, rows), counters)
    assert row_multiset(deduped_df) == {(1, "a"): 1, (None, "b"): 1, (1, "c"): 1}
