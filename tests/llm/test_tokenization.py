import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stayline.llm import queries
from stayline.llm.tokenization import (
    compile_model,
    decode,
    decode_documents,
    encode,
    encode_documents,
)
from stayline.llm.transducer import MergeFilter
from stayline.sources.frames import create_small_dataframe
from tests.llm.corpora import row_multiset, documents, random_text, sample_rows

MEMO = MergeFilter.new_memo()


@pytest.fixture(scope="module")
def model_bytes():
    return (Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


def make_random_model(model_type, seed, byte_fallback=True):
    """Build a model with random pieces over a tiny alphabet, so texts have many segmentations."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for byte in range(256 if byte_fallback else 0):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE)
    multi_char_pieces = {
        "".join(rng.choices("▁abé", k=rng.randint(2, 4))) for _ in range(80)
    }
    for text in [*"▁abé", *sorted(multi_char_pieces)]:
        model.pieces.add(piece=text, score=-rng.randint(1, 12))
    return model


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, library):
    texts = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.encoded_documents(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(texts[row.doc_id])
        assert row.round_trip and row.n_tokens == len(row.token_ids)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n▁-=*aeinthé日本🙂\0"), max_size=6))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(
    model_bytes, library, texts
):
    model = compile_model(model_bytes)
    token_ids = encode(model, pa.array(texts, pa.string()), MEMO)
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(model, token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_random_models_with_tied_scores_match_sentencepiece(kind, seed, byte_fallback):
    serialised = make_random_model(kind, seed, byte_fallback).SerializeToString()
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("  aaabbé日", k=rng.randrange(25))) for _ in range(400)
    ]
    token_ids = encode(
        compile_model(serialised), pa.array(texts), MergeFilter.new_memo()
    )
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=serialised
    ).encode(texts)


@pytest.mark.parametrize(
    ("rules", "trims_spaces"), [("nmt_nfkc", True), ("nfkc_cf", False)]
)
def test_character_normalisation_matches_sentencepiece(
    model_bytes, rules, trims_spaces
):
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(0)
    normaliser_proto = SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    spec = model.normalizer_spec
    spec.precompiled_charsmap = ModelProto.FromString(
        normaliser_proto
    ).normalizer_spec.precompiled_charsmap
    spec.remove_extra_whitespaces = trims_spaces
    alphabet = "  \n\t\0\x01AeéﬁＡ㈱ｶﾞ½▁¨\u0301\u0323\u0302\u1100\u1161\u11a8\u200b\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    serialised = model.SerializeToString()
    token_ids = encode(compile_model(serialised), pa.array(texts), MEMO)
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=serialised
    ).encode(texts)
    assert encode(compile_model(serialised), pa.array([""]), MEMO).to_pylist() == [[]]


def test_consecutive_unknown_characters_form_one_token_without_byte_fallback():
    model = make_random_model(TrainerSpec.UNIGRAM, 0, byte_fallback=False)
    model.normalizer_spec.add_dummy_prefix = False
    serialised = model.SerializeToString()
    texts = ["日本", "", "xyz", "a日x b🙂", "日"]
    compiled = compile_model(serialised)
    reference = SentencePieceProcessor(model_proto=serialised)
    token_ids = encode(compiled, pa.array(texts), MergeFilter.new_memo())
    assert token_ids.to_pylist() == reference.encode(texts)
    assert decode(compiled, token_ids).to_pylist() == reference.decode(
        reference.encode(texts)
    )
    with pytest.raises(IndexError):
        decode(compiled, pa.array([[len(model.pieces)]]))


def with_user_defined_pieces(model, pieces):
    """Mark the pieces as user-defined in place, adding missing ones, and return the serialised model."""
    vocab = {piece.piece: piece for piece in model.pieces}
    for text in pieces:
        piece = vocab[text] if text in vocab else model.pieces.add(piece=text)
        piece.type, piece.score = ModelProto.SentencePiece.USER_DEFINED, 0
    return model.SerializeToString()


@pytest.mark.parametrize("maps_characters", [False, True])
def test_user_defined_pieces_are_neither_normalised_nor_merged(
    model_bytes, maps_characters
):
    model = ModelProto.FromString(model_bytes)
    rng = random.Random(1)
    if maps_characters:
        normaliser_proto = SentencePieceNormalizer(
            rule_name="nfkc_cf"
        ).serialized_model_proto()
        charsmap = ModelProto.FromString(
            normaliser_proto
        ).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    symbols = [
        "<MASK>",
        "<sep>",
        "<sep><sep>",
        "p><",
        "▁▁▁",
        "\n",
        "Ａe",
        "\u0301<",
        "he",
    ]
    serialised = with_user_defined_pieces(model, symbols)
    parts = [*symbols, *" <>eＡ日\u0301", "  ", "the", "sep"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    compiled = compile_model(serialised)
    reference = SentencePieceProcessor(model_proto=serialised)
    token_ids = encode(compiled, pa.array(texts), MergeFilter.new_memo())
    assert token_ids.to_pylist() == reference.encode(texts)
    expected_texts = [reference.decode(ids) for ids in token_ids.to_pylist()]
    assert decode(compiled, token_ids).to_pylist() == expected_texts


@pytest.mark.parametrize("seed", range(4))
def test_unigram_model_with_user_defined_pieces_matches_sentencepiece(seed):
    model = make_random_model(TrainerSpec.UNIGRAM, seed)
    rng = random.Random(seed)
    for piece in model.pieces:
        piece.score *= rng.uniform(0.5, 1)
    symbols = ["<sep>", "<sep>é", "p>ab", "\n", "▁<"]
    serialised = with_user_defined_pieces(model, symbols)
    texts = [
        "".join(rng.choices([*symbols, *" aabé<"], k=rng.randrange(9)))
        for _ in range(1000)
    ]
    token_ids = encode(
        compile_model(serialised), pa.array(texts), MergeFilter.new_memo()
    )
    expected = SentencePieceProcessor(model_proto=serialised).encode(texts)
    # Ignore token order: permutations of the same pieces have equal scores, so floating-point
    # rounding in SentencePiece breaks the tie.
    assert list(map(sorted, token_ids.to_pylist())) == list(map(sorted, expected))


@pytest.mark.parametrize(
    ("piece", "piece_type", "fault"),
    [("<sep>", "UNUSED", "unused pieces"), ("a b", "USER_DEFINED", "unmarked spaces")],
)
def test_rejects_unsupported_model(piece, piece_type, fault):
    model = make_random_model(TrainerSpec.BPE, 0)
    model.pieces.add(piece=piece, type=piece_type)
    with pytest.raises(ValueError, match=fault):
        compile_model(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, library):
    model = queries.default_tokenizer(spark)
    rows = [(1, ""), (2, " <s> </s> "), (None, "no id"), (3, "twice"), (3, "twice")]
    rows += [(4, random_text(1, 150_000)), (5, "a" * 20_000 + " " * 5_000)]
    encoded_df = encode_documents(documents(spark, [*rows, (6, None)]), model)
    assert row_multiset(decode_documents(encoded_df, model)) == row_multiset(
        documents(spark, [*rows, (6, "")])
    )
    texts = dict([*rows, (6, "")])
    assert all(
        row.token_ids == library.encode(texts[row.doc_id])
        for row in encoded_df.collect()
    )


def test_decodes_control_tokens_nulls_and_invalid_utf8(spark, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xE6>")
    rows = [(1, None), (2, [1, word_id, None, 2]), (3, [word_id, invalid_byte_id])]
    encoded_df = create_small_dataframe(
        spark, rows, "doc_id long, token_ids array<int>"
    )
    decoded_df = decode_documents(encoded_df, queries.default_tokenizer(spark))
    assert sorted(row_multiset(decoded_df)) == [(1, ""), (2, "the"), (3, "the�")]
