"""Tests that encoding matches SentencePiece's token ids and decoding restores the text."""

import random
import struct
from itertools import cycle, islice, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterline.llm.piece_model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from meterline.llm.tokenization import Codec, decode, encode, load_model
from meterline.llm.viterbi import StreamingViterbi
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    records,
)
from tests.support import frame, collect_rows

FRAGMENTS = [
    "the",
    " ",
    "  ",
    "a",
    "ing",
    "=",
    "-",
    "\n",
    "é",
    "漢",
    "🙂",
    "<s>",
    "<0x41>",
    "0",
    "_",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


def make_random_unigram_model(special_token_type: int = CONTROL) -> PieceModel:
    """Build a model of random pieces whose scores sum without rounding error and often tie."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        body = bytes(
            [
                10,
                len(piece_bytes),
                *piece_bytes,
                21,
                *struct.pack("<f", score),
                24,
                piece_type,
            ]
        )
        return bytes([10, len(body), *body])

    rng = random.Random(0)
    ngrams = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("▁abc", repeat=size)
    ]
    pieces = [*"▁abc", *rng.sample(ngrams, 120)]
    entries = [
        serialize_piece(piece, -rng.randint(2, 16) / 2, NORMAL) for piece in pieces
    ]
    special_entries = serialize_piece("<unk>", 0, UNKNOWN) + serialize_piece(
        "<s>", 0, special_token_type
    )
    return PieceModel.parse(special_entries + b"".join(entries))


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def bpe(model):
    return Codec(model), SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def unigram():
    model = make_random_unigram_model()
    return Codec(model), SentencePieceProcessor(model_proto=model.serialized)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_bpe_codec_matches_sentencepiece(bpe, texts):
    codec, reference = bpe
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "-=", "the", "漢", "\x00"])
def test_encoding_of_long_repeated_sequences_matches_sentencepiece(bpe, unit):
    codec, reference = bpe
    texts = [unit * count for count in (*range(1, 70), 20_001)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aaabbc xé", max_size=120), min_size=1, max_size=4))
def test_unigram_codec_matches_sentencepiece(unigram, texts):
    codec, reference = unigram
    expected = [reference.encode(text) for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("by_merges", [False, True])
def test_viterbi_emits_pieces_incrementally_from_unbounded_stream(by_merges):
    viterbi = StreamingViterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2, "ca": -9}, by_merges
    )
    consumed = []
    stream = (consumed.append(character) or character for character in cycle("abc"))
    assert list(islice(viterbi.pieces(stream), 1000)) == ["ab", "c"] * 500
    assert len(consumed) <= 1500 + 8


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="learned pieces"):
        make_random_unigram_model(USER_DEFINED)


def test_decodes_edge_case_token_ids(spark, model):
    word_id = model.pieces.index("▁word")
    partial_utf8_id = model.pieces.index("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 2**40],
        [partial_utf8_id],
        [2],
    ]
    decoded_df = decode(
        frame(spark, "ids array<long>, text int", [(ids, 0) for ids in id_lists]), model
    )
    expected = ["", "", "word word", "word ⁇  ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}", ""]
    assert [text for _, text in collect_rows(decoded_df)] == expected


def test_round_trip_preserves_edge_case_rows_and_extra_columns(spark, model, bpe):
    encoded_df = encode(make_edge_case_documents(spark), model, verify=True)
    rows = records(decode(encoded_df.withColumnRenamed("text", "original"), model))
    for row in rows:
        assert row["round_trip"] and row["text"] == (row["original"] or "")
        assert row["ids"] == bpe[1].encode(row["text"]) and row["n_tokens"] == len(
            row["ids"]
        )
    assert_extra_columns_preserved(rows)
    assert decode(encode(make_documents(spark, []), model), model).collect() == []


def test_lossy_normalisation_fails_round_trip_check(spark, model):
    assert (
        not encode(make_documents(spark, ["a▁b"]), model, verify=True)
        .first()
        .round_trip
    )
