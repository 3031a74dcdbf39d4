"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

A model file is compiled once into transducers (see ``transducer``), whose size is bounded by the
vocabulary. Each task splits its texts into independent segments and encodes each distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stayline.llm.buffers import (
    to_binary_array,
    bounded_slices,
    sizes_to_offsets,
    flatten_bytes,
    text_slices,
)
from stayline.llm.corpus import doc_id, text_or_empty
from stayline.llm.normaliser import WORD_MARKER, CharacterMap, Normaliser
from stayline.llm.symbols import SymbolMatcher
from stayline.llm.transducer import Lexicon, MergeFilter, Transducer
from stayline.sources.files import Folder

# SentencePiece gives an unknown character the cost of the rarest piece plus this penalty.
UNKNOWN_PENALTY = 10.0
# The score that a unigram model gives a user-defined piece for each byte after its first.
USER_DEFINED_BONUS = 0.1

_TEXT_BYTES_PER_CHUNK = 4 << 20
_TOKENS_PER_CHUNK = 1 << 20

_Piece = ModelProto.SentencePiece


def _check_supported(model: ModelProto, piece_ids: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    violations = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "maps characters when decoding": bool(
            model.denormalizer_spec.precompiled_charsmap
        ),
        "does not mark the starts of words": trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces,
        "has unused pieces": any(piece.type == _Piece.UNUSED for piece in model.pieces),
        "has pieces with unmarked spaces": any(
            " " in piece.piece for piece in model.pieces
        ),
        "has pieces whose characters are not pieces": not set("".join(piece_ids))
        <= piece_ids.keys(),
    }
    if any(violations.values()):
        raise ValueError(
            "The model "
            + " and ".join(reason for reason in violations if violations[reason])
        )


def _build_normaliser(model: ModelProto) -> Normaliser:
    spec = model.normalizer_spec
    char_map = (
        CharacterMap.compile(spec.precompiled_charsmap)
        if spec.precompiled_charsmap
        else None
    )
    user_defined = (
        piece.piece for piece in model.pieces if piece.type == _Piece.USER_DEFINED
    )
    symbol_matcher = SymbolMatcher.compile(user_defined)
    return Normaliser(
        char_map, symbol_matcher, spec.remove_extra_whitespaces, spec.add_dummy_prefix
    )


def _compute_piece_costs(model: ModelProto, byte_piece_ids: list[int]) -> np.ndarray:
    """Return each piece's cost. In byte fallback, only a character's first byte has a cost."""
    is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
    costs = np.array([-piece.score for piece in model.pieces])
    if not is_unigram:
        # Only the order matters for BPE. Make all costs non-negative so that no path is cheaper
        # than a user-defined piece.
        costs -= costs.min()
    costs[byte_piece_ids] = costs.max() + UNKNOWN_PENALTY
    costs[byte_piece_ids[0x80:0xC0]] = 0
    bonus = USER_DEFINED_BONUS if is_unigram else 0
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == _Piece.USER_DEFINED:
            costs[piece_id] = -bonus * (len(piece.piece.encode()) - 1)
    return costs


@lru_cache(maxsize=4)
def compile_model(serialised: bytes) -> Transducer:
    """Compile a unigram or BPE model.

    Raises ``ValueError`` for unsupported models, whose encoding would not match SentencePiece's.
    """
    model = ModelProto.FromString(serialised)
    piece_types = [piece.type for piece in model.pieces]
    if not model.trainer_spec.byte_fallback:
        model.pieces.extend(
            _Piece(piece=f"<0x{n:02X}>", type=_Piece.BYTE) for n in range(256)
        )
    piece_ids, user_defined, byte_piece_ids, surface_forms = {}, {}, [0] * 256, []
    for piece_id, piece in enumerate(model.pieces):
        text = piece.piece.replace(WORD_MARKER, " ")
        if piece.type == _Piece.NORMAL:
            piece_ids[text] = piece_id
            surface_forms.append(text.encode())
        elif piece.type == _Piece.USER_DEFINED:
            user_defined[text] = piece_id
            surface_forms.append(text.encode())
        elif piece.type == _Piece.BYTE:
            surface_forms.append(
                bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
            )
            byte_piece_ids[ord(surface_forms[-1])] = piece_id
        else:
            is_unknown = piece.type == _Piece.UNKNOWN
            surface_forms.append(
                model.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    _check_supported(model, piece_ids)

    costs = _compute_piece_costs(model, byte_piece_ids)
    merge_filter = None
    symbol_matcher = None
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        cost_by_text = dict(zip(piece_ids, costs[list(piece_ids.values())].tolist()))
        merge_filter, unreachable = MergeFilter.compile(
            piece_ids, cost_by_text, len(costs)
        )
        piece_ids = {
            text: piece_id
            for text, piece_id in piece_ids.items()
            if piece_id not in unreachable
        }
        symbol_matcher = SymbolMatcher.compile(user_defined)
    return Transducer(
        _build_normaliser(model),
        Lexicon.compile(piece_ids | user_defined, byte_piece_ids, len(costs)),
        merge_filter,
        symbol_matcher,
        costs,
        pa.array(surface_forms, pa.large_binary()),
        len(piece_types),
        piece_types.index(_Piece.UNKNOWN),
    )


def load_model(spark: SparkSession, path: str) -> Transducer:
    """Read and compile a model file. Executors do not need access to the file."""
    folder, _, name = path.rpartition("/")
    return compile_model(Folder(spark, folder or ".").read_bytes(name))


def encode(model: Transducer, texts: pa.Array, memo: np.ndarray) -> pa.Array:
    """Encode each text as a list of piece ids."""
    data, text_bounds = flatten_bytes(model.normaliser.apply(texts))
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    bounds = model.segment_bounds(data, text_bounds)
    segments = to_binary_array(data, bounds).dictionary_encode()
    tokens = model.shortest_paths(segments.dictionary, memo).take(segments.indices)
    offsets = tokens.offsets.take(np.searchsorted(bounds, text_bounds))
    return model.output(tokens.values.to_numpy(), offsets.to_numpy())


def decode(model: Transducer, token_ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    data, bounds = flatten_bytes(
        model.spellings[: model.n_pieces].take(token_ids.flatten())
    )
    normalised_texts = to_binary_array(
        data, bounds[sizes_to_offsets(token_ids.value_lengths().to_numpy())]
    )
    return pa.array(
        map(model.normaliser.undo, normalised_texts.to_pylist()), pa.string()
    )


def encode_documents(docs: DataFrame, model: Transducer) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    Rows are encoded independently, regardless of id, and an empty text has no tokens. The names of
    control pieces are treated as ordinary text. ``round_trip`` is true if decoding reproduces the
    text. It is false when normalisation is lossy, as when a word marker (U+2581) becomes a space,
    or when a model without byte fallback encounters an out-of-vocabulary character.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = MergeFilter.new_memo()
        for batch in batches:
            for chunk in text_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
                token_ids = encode(model, batch["text"][chunk], memo)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "token_ids": token_ids,
                        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(
                            decode(model, token_ids), batch["text"][chunk]
                        ),
                    }
                )

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model: Transducer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into rows of ``doc_id`` and ``text``.

    Control pieces, null token ids and null lists produce no text. An out-of-range token id raises
    an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["token_ids"].offsets.to_numpy(), _TOKENS_PER_CHUNK
            ):
                texts = decode(model, batch["token_ids"][chunk])
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": texts})

    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array()).alias(
        "token_ids"
    )
    tokens_df = encoded.select(doc_id(), token_ids)
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")
