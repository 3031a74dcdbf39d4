import re
import zlib
from collections import Counter

import pytest

from stayline.llm import language, queries
from stayline.llm.language import identify_languages, build_language_profiles
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, documents, sample_rows

TRAINING_SCHEMA = "text string, lang string"


def build_ngram_profile(texts, size):
    counts = Counter(
        padded[i : i + n]
        for text in texts
        for padded in (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
        for n in (1, 2, 3)
        for i in range(len(padded) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :size
    ]
    return {ngram: rank for rank, ngram in enumerate(ranked)}


def test_predictions_match_reference_out_of_place_distance(spark, samples):
    rows = sample_rows(str(samples / "sf0.001"), "documents", "text", "lang")
    size = 120
    reference_profiles = {
        name: build_ngram_profile([text for text, lang in rows if lang == name], size)
        for name in {lang for _, lang in rows}
    }
    texts = [text for text, _ in rows[:30]] + [" ".join(text for text, _ in rows)]
    profiles = build_language_profiles(
        create_small_dataframe(spark, rows, TRAINING_SCHEMA), size
    )
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), profiles
    ).collect():
        doc_profile = build_ngram_profile([texts[row.doc_id]], size)
        distance, nearest_lang = min(
            (
                sum(
                    abs(rank - ranks[g]) if g in ranks else size
                    for g, rank in doc_profile.items()
                ),
                name,
            )
            for name, ranks in reference_profiles.items()
        )
        assert row.lang_pred == nearest_lang
        assert row.score == pytest.approx(1 - distance / size / len(doc_profile))


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.97


def test_handles_non_alphabetic_text_ties_and_non_latin_scripts(spark):
    training_rows = [
        ("abc", "b"),
        ("abc", "a"),
        ("日本語", "ja"),
        ("xyz", None),
        (None, "c"),
    ]
    profiles = build_language_profiles(
        create_small_dataframe(spark, training_rows, TRAINING_SCHEMA)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... ²"),
        (4, "ABC"),
        (None, "日本語"),
        (5, "q"),
        (5, "q"),
    ]
    assert row_multiset(identify_languages(documents(spark, rows), profiles)) == {
        (1, "und", 0.0): 1,
        (2, "und", 0.0): 1,
        (3, "und", 0.0): 1,
        (4, "a", 1.0): 1,
        (None, "ja", 1.0): 1,
        (5, "a", 0.0): 2,
    }


def test_empty_training_set_predicts_undetermined(spark):
    profiles = build_language_profiles(
        create_small_dataframe(spark, [], TRAINING_SCHEMA)
    )
    assert row_multiset(identify_languages(documents(spark, [(1, "a")]), profiles)) == {
        (1, "und", 0.0): 1
    }


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        build_language_profiles(
            create_small_dataframe(
                spark, [("text", name) for name in "abc"], TRAINING_SCHEMA
            ),
            size=3,
        )
