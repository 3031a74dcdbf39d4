import math
import random
import re
from collections import Counter

import pytest
import xxhash

from stayline.llm import queries
from stayline.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    detect_contamination,
    decontaminate,
)
from stayline.llm.hamming import hamming_join
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, documents, random_text, sample_rows

ITEMS_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def build_shingles(words, width):
    counts = Counter(
        " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
    )
    return {
        f"{shingle}#{n}" if n else shingle
        for shingle, count in counts.items()
        for n in range(count)
    }


def reference_simhash(shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_matches(docs, items, config):
    """Yield the expected matches by comparing every document window with every benchmark item."""
    width = config.shingle_words
    shingles_by_item = {
        item_id: build_shingles(extract_words(text), width) for item_id, text in items
    }
    item_frequency = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in shingles
    )
    weights = {
        shingle: math.ceil(1000 / (1 + math.log(n)))
        for shingle, n in item_frequency.items()
    }
    for doc_id, words in ((doc_id, extract_words(text)) for doc_id, text in docs):
        for item_id, item in shingles_by_item.items():
            for start in range(len(words)):
                window = build_shingles(
                    words[start : start + len(item) + width - 1], width
                )
                union_weight = sum(map(weights.get, item)) + 1000 * len(item - window)
                similarity = sum(map(weights.get, item & window)) / union_weight
                if similarity >= config.min_similarity:
                    distance = (
                        reference_simhash(item) ^ reference_simhash(window)
                    ).bit_count()
                    yield doc_id, item_id, start, distance, similarity


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (14, 5)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        target
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for target in targets * 30
    }

    def create_fingerprint_df(values, column):
        return create_small_dataframe(
            spark, [(value - 2**63,) for value in values], f"{column} long"
        )

    pairs_df = hamming_join(
        create_fingerprint_df(probes, "fingerprint"),
        create_fingerprint_df(targets, "target_fingerprint"),
        [],
        radius,
        blocks,
    )
    assert row_multiset(pairs_df, "fingerprint", "target_fingerprint") == {
        (a - 2**63, b - 2**63): 1
        for a in probes
        for b in targets
        if (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shingle_words=2, min_similarity=0.6)]
)
def test_benchmark_matches_equal_brute_force_reference(spark, no_broadcasts, matching):
    rng = random.Random(6)
    template = random_text(99, 9)
    items = [(i, random_text(i, rng.randint(8, 70))) for i in range(6)]
    items += [(i, f"{template} {random_text(i, 20)}") for i in (6, 7, 8)] + [
        (9, "la di da " * 9)
    ]
    docs = []
    for doc_id in range(60):
        passage = rng.choice(items)[1].split()[rng.randrange(3) :]
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "other", "two more"])
        padding = [
            random_text(100 + doc_id + seed_offset, rng.choice([0, 15]))
            for seed_offset in (0, 1000)
        ]
        docs.append((doc_id, " ".join([padding[0], *passage, padding[1]])))
    matches_df = find_benchmark_matches(
        documents(spark, docs),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        matching,
    )
    expected = Counter(reference_matches(docs, items, matching))
    assert 10 < len({match[0] for match in expected}) < 60
    assert (
        row_multiset(matches_df, "row_key.doc_id", *matches_df.columns[1:]) == expected
    )


def test_finds_edited_quotes_beyond_hamming_radius(spark):
    items = [(i, random_text(i, 50)) for i in range(3)]
    quotes = [
        " ".join([*words[:position], "edited", *words[position + 1 :]])
        for words in (text.split() for _, text in items)
        for position in range(5, 45)
    ]
    docs = list(enumerate(quotes))
    expected = Counter(reference_matches(docs, items, MatchConfig()))
    assert len(expected) == len(docs)
    assert any(distance > MatchConfig().radius for *_, distance, _ in expected)
    matches_df = find_benchmark_matches(
        documents(spark, docs), create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert (
        row_multiset(matches_df, "row_key.doc_id", *matches_df.columns[1:]) == expected
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    benchmark = sample_rows(sample_dir, "benchmark", "text")
    items = [f" {' '.join(extract_words(text))} " for (text,) in benchmark]
    expected = Counter(
        (doc_id, any(map(f" {' '.join(extract_words(text))} ".__contains__, items)))
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert row_multiset(result_df, "doc_id", "contaminated") == expected


def test_handles_edge_case_documents_and_items(spark):
    item = random_text(1, 12)
    null_id_text = random_text(2, 5)
    filler = random_text(3, 100_000)
    items = [
        (7, item),
        (4, item.upper()),
        (None, null_id_text),
        (5, None),
        (6, ""),
        (8, "too short"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "too long"),
        (None, "no id"),
        (9, "same id"),
        (9, "same id"),
    ]
    contaminated = [
        (9, f"{item}. {item}"),
        (None, null_id_text),
        (10, f"{filler}\n{item.title()}!"),
    ]
    contaminated.append((11, "too short"))
    docs_df = documents(spark, clean + contaminated)
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    assert row_multiset(decontaminate(docs_df, benchmark_df)) == Counter(clean)
    assert row_multiset(
        detect_contamination(docs_df, benchmark_df).filter("contaminated")
    ) == {
        (9, True, 4, 0, 0, 1.0): 1,
        (None, True, None, 0, 0, 1.0): 1,
        (10, True, 4, 100_000, 0, 1.0): 1,
        (11, True, 8, 0, 0, 1.0): 1,
    }
    assert (
        decontaminate(docs_df, create_small_dataframe(spark, [], ITEMS_SCHEMA)).count()
        == 10
    )


def test_detects_short_items_and_items_without_spaces(spark):
    # The benchmark items and the documents quoting them are synthetic.
    items = [
        (1, "Quorlen"),
        (2, "name the blue moon"),
        (3, "Name the blue moon?"),
        (4, "?!"),
    ]
    items += [(5, "蓝色的月亮叫什么名字"), (6, "红星")]
    clean = [
        (1, "quorlens name the blue"),
        (2, "moon blue the name?!"),
        (3, "蓝色的星"),
    ]
    contaminated = [(4, "ask QUORLEN"), (5, "now name the blue moon, please")]
    contaminated += [(6, "请问蓝色的月亮叫什么名字呢"), (7, "看红星吧")]
    result_df = detect_contamination(
        documents(spark, clean + contaminated),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
    )
    assert row_multiset(result_df.filter("contaminated")) == {
        (4, True, 1, 1, 0, 1.0): 1,
        (5, True, 2, 1, 0, 1.0): 1,
        (6, True, 5, 2, 0, 1.0): 1,
        (7, True, 6, 1, 0, 1.0): 1,
    }


def test_removes_full_and_partial_copies_of_long_item(spark):
    item = random_text(1, 3000)
    rows = [
        (1, item),
        (2, " ".join(item.split()[1000:1400])),
        (3, random_text(2, 3000)),
    ]
    clean_df = decontaminate(
        documents(spark, rows), create_small_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert row_multiset(clean_df, "doc_id") == {(3,): 1}
