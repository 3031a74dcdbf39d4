"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayline.llm import queries
from stayline.llm.corpus import row_key
from stayline.llm.identifiers import find_identifiers
from stayline.llm.sanitisation import (
    DIRECTORY_SIZE,
    SanitisationPolicy,
    find_co_occurrences,
    sanitise,
)
from tests.llm.corpora import row_multiset, documents, uses_python_workers, sample_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def parse_entity(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "email":
        return matched_text.lower()
    if kind == "ip":
        octets = tuple(map(int, matched_text.split(".")))
        return octets if max(octets) <= 255 else None
    is_valid = (
        12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "card"
        else 9 <= len(digits) <= 15
    )
    return (kind, *digits) if is_valid else None


def plain_identifiers(text):
    """Return a sorted list of (start, rank, end, kind, entity), one per valid identifier."""
    candidates = (
        (match.start(), rank, match.end(), kind, parse_entity(kind, match[0]))
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text)
    )
    return sorted(span for span in candidates if span[-1])


def reference_spans(texts):
    """Yield each text's expected spans, scoring the disclosure risk of its word-entity pairs."""
    identifiers = list(map(plain_identifiers, texts))
    docs_by_entity, docs_by_word = {}, {}
    for doc_index, text in enumerate(texts):
        for span in identifiers[doc_index]:
            docs_by_entity.setdefault(span[-1], set()).add(doc_index)
        for word in set(re.findall(r"[^\W_]+", text.lower())):
            docs_by_word.setdefault(word, set()).add(doc_index)

    def is_disclosure_risk(word_docs, entity_docs):
        joint_count = len(word_docs & entity_docs)
        information_content = math.log(len(texts) / len(entity_docs))
        return (
            information_content + math.log(joint_count / len(word_docs))
        ) / information_content >= 0.9

    for text, spans in zip(texts, identifiers):
        terms = [
            (word.start(), 4, word.end(), "term")
            for word in re.finditer(r"[^\W_]+", text)
            if any(
                is_disclosure_risk(
                    docs_by_word[word[0].lower()], docs_by_entity[span[-1]]
                )
                for span in spans
            )
            and not any(
                start <= word.start() and word.end() <= end
                for start, _, end, *_ in spans
            )
        ]
        yield [
            f"{kind}:{start}:{end}" for start, _, end, kind, *_ in sorted(spans + terms)
        ]


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(8)
    pieces = [*"0159..  -+()@_a🙂\n", "255.", "256.", "0001.", "a@b.c", "+1 555"]
    pieces.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3.99999999999",
        "000000000000",
    ]
    identifiers_df = documents(spark, list(enumerate(texts))).select(
        "text", find_identifiers(F.col("text"))
    )
    kind_counts = Counter()
    for text, spans in identifiers_df.collect():
        assert [span[:4] for span in spans] == [
            span[:4] for span in plain_identifiers(text)
        ], text
        kind_counts.update(span.kind for span in spans)
    assert set(kind_counts) == set(PATTERNS)


def test_sample_spans_match_reference(spark, sample_dir):
    ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = Counter()
    for doc_id, spans in zip(ids, reference_spans(texts)):
        identifier_spans = ",".join(
            span for span in spans if not span.startswith("term")
        )
        counts = [identifier_spans.count(kind) for kind in PATTERNS]
        expected[
            (
                doc_id,
                *counts,
                hashlib.sha256(identifier_spans.encode()).hexdigest(),
                ",".join(spans),
            )
        ] = 1
    assert (
        row_multiset(
            queries.personal_data_spans(spark, sample_dir).drop("sanitised_sha256")
        )
        == expected
    )


def test_generalises_or_redacts_quasi_identifiers(spark, no_broadcasts):
    rows = [
        (1, "the baker Quorlen of Marfield: quorlen@example.org 🙂"),
        (2, "QUORLEN@example.org is the mail of quorlen in Marfield, unique"),
        (3, "the lone 10.0.0.1 of Zyx"),
    ]
    rows += [(i, "the baker of the market is in") for i in range(4, 30)]
    result_df = sanitise(documents(spark, rows))
    assert dict(row_multiset(result_df, "doc_id", "text").keys()) == dict(rows) | {
        1: "the baker [TERM] of Mar*: [EMAIL] 🙂",
        2: "[EMAIL] is the [TERM] of [TERM] in Mar*, [TERM]",
        3: "the [TERM] [IP] of [TERM]",
    }
    assert not uses_python_workers(result_df)


def test_sanitises_name_next_to_single_occurrence_identifier(spark):
    # The names, addresses and numbers are synthetic.
    rows = [
        (1, "ask Quorlen at q@example.org"),
        (2, "ask Marvek at +1 555 010 0199"),
        (3, "ask Zyxa at 10.0.0.1"),
        (4, "ask Ulbrith at 4111 1111 1111 1111"),
    ]
    rows += [(i, "ask at the market") for i in range(5, 30)]
    assert dict(
        row_multiset(sanitise(documents(spark, rows)), "doc_id", "text").keys()
    ) == dict(rows) | {
        1: "ask [TERM] at [EMAIL]",
        2: "ask Mar* at [PHONE]",
        3: "ask [TERM] at [IP]",
        4: "ask [TERM] at [CARD]",
    }


def make_contact_list(person_ids):
    return " ".join(
        f"name{person_id} box{person_id}@example.org" for person_id in person_ids
    )


@pytest.mark.parametrize("directory_size", [1, 3, DIRECTORY_SIZE, 1000])
def test_overlapping_contact_lists_match_reference(spark, directory_size):
    rng, texts = random.Random(3), []
    for size in rng.choices([0, 1, 2, 4, 10, 30], [8, 8, 4, 2, 1, 1], k=150):
        person_ids = rng.sample(range(300), size)
        towns = [
            f"town{person_id // 2}" for person_id in person_ids if rng.random() < 0.6
        ]
        texts.append(
            " ".join(
                [make_contact_list(person_ids), *towns, f"word{rng.randrange(60)}"]
            )
        )
    rows = [*enumerate(texts), *enumerate(texts[:10]), *enumerate(texts[10:20], 1000)]
    expected = Counter(
        (doc_id, ",".join(spans))
        for (doc_id, _), spans in zip(rows, reference_spans([text for _, text in rows]))
    )
    result_df = sanitise(
        documents(spark, rows), directory_size=directory_size
    ).selectExpr(
        "doc_id",
        "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')",
    )
    assert row_multiset(result_df) == expected
    assert sum(spans.count("term") for _, spans in expected) > 100


def test_co_occurrences_scale_linearly_with_contact_list_length(spark):
    def count_co_occurrences(n_people):
        contact_lists = [
            make_contact_list(range(start, n_people)) for start in range(3)
        ]
        texts = contact_lists + [
            make_contact_list([person_id]) for person_id in range(n_people)
        ]
        identifiers_df = documents(spark, list(enumerate(texts))).select(
            row_key(), "text", find_identifiers(F.col("text")).alias("identifiers")
        )
        return find_co_occurrences(
            identifiers_df, SanitisationPolicy(), DIRECTORY_SIZE
        ).count()

    assert count_co_occurrences(1000) <= 4.1 * count_co_occurrences(250)


def test_handles_overlapping_spans_edge_case_rows_and_long_runs(spark):
    long_runs = "a" * 200_000 + " @ " + "1" * 200_000 + "x" + "2 " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "x@y.z"),
        *[(3, "a")] * 2,
        (4, "call +1 000 000 000 009!"),
    ]
    rows += [(5, long_runs), (6, "n 1.1.1.1, " * 20_000), (7, "u@v" + ".w" * 100_000)]
    result_df = sanitise(documents(spark, rows))
    assert row_multiset(result_df.select("doc_id", "text", F.size("spans"))) == {
        (1, "", 0): 1,
        (2, "", 0): 1,
        (None, "[EMAIL]", 1): 1,
        (3, "a", 0): 2,
        (4, "[TERM] [PHONE]!", 3): 1,
        (5, long_runs, 0): 1,
        (6, "[TERM] [IP], " * 20_000, 40_000): 1,
        (7, "[EMAIL]", 1): 1,
    }


def test_entity_in_every_document_is_masked_without_redacting_other_terms(spark):
    rows = [(1, "ask a@b.c"), (1, "ask a@b.c")]
    assert row_multiset(sanitise(documents(spark, rows)), "text") == {
        ("ask [EMAIL]",): 2
    }
