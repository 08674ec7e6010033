"""Compare the transducer with the SentencePiece library on the public BPE model and small synthetic models."""

from __future__ import annotations

import struct
import tracemalloc
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import make_documents_df, collect_sorted
from tests.rows import get_query_plan
from wattmill.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from wattmill.llm.pieces import Decoder, Encoder, decode_pieces, encode_pieces
from wattmill.llm.queries import default_piece_model_path

FRAGMENTS = [
    " ",
    " " * 13,
    "\n",
    "\r",
    "the",
    "ing",
    "a",
    "=",
    "-",
    "▁",
    "<s>",
    "<0x41>",
    "é",
    "梦",
    "🦦",
    "\0",
    "12",
]


@pytest.fixture(scope="module")
def public_model():
    model = PieceModel.read(default_piece_model_path())
    return (
        Encoder(model),
        Decoder(model),
        SentencePieceProcessor(model_file=default_piece_model_path()),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(public_model, texts):
    encoder, decoder, reference = public_model
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_long_texts_without_spaces(public_model):
    encoder, _, reference = public_model
    texts = [
        "a" * 70_000,
        " " * 3001,
        "".join(Random(0).choices("abcdefXYZ019+/梦", k=200_000)),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_lattice_memory_is_bounded_for_long_runs(public_model, monkeypatch):
    monkeypatch.setattr("wattmill.llm.transducer._LATTICE_CHARACTERS", 1000)
    encoder, _, reference = public_model
    text = "=" * 20_000
    encoder.encode(pa.array([text[:100]]))
    tracemalloc.start()
    try:
        ids = encoder.encode(pa.array([text]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == [reference.encode(text)] and peak_bytes < 250 * len(text)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def write_model(
    path, pieces, algorithm, collapses_spaces=False, character_map=b""
) -> str:
    """Write a SentencePiece model file from (text, score, kind) tuples and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    entries = [
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for text, score, kind in pieces
    ]
    byte_fallback = any(kind == BYTE for *_, kind in pieces)
    trainer_spec = bytes([24, algorithm, 0x98, 2, byte_fallback])
    normalizer_spec = bytes([32, collapses_spaces])
    options = encode_field(2, trainer_spec) + encode_field(
        3, encode_field(2, character_map) + normalizer_spec
    )
    path.write_bytes(b"".join(encode_field(1, entry) for entry in entries) + options)
    return str(path)


def make_random_pieces(
    rng: Random, algorithm: int, byte_fallback: bool
) -> list[tuple[str, float, int]]:
    texts = sorted(
        {*"ab▁", *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(60))}
    )
    # Use few distinct scores for BPE so that many merges tie.
    pieces = [
        (text, -rng.randint(1, 6 if algorithm == BPE else 999) / 64, NORMAL)
        for text in texts
    ]
    pieces += [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL)]
    return pieces + [
        (f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]


def assert_matches_sentencepiece(path: str, inputs: list[str]) -> None:
    reference = SentencePieceProcessor(model_file=path)
    model = PieceModel.read(path)
    ids = Encoder(model).encode(pa.array(inputs))
    assert ids.to_pylist() == reference.encode(inputs)
    assert Decoder(model).decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def load_builtin_character_map(tmp_dir, name: str) -> bytes:
    (tmp_dir / name).write_bytes(
        SentencePieceNormalizer(rule_name=name).serialized_model_proto()
    )
    return PieceModel.read(str(tmp_dir / name)).character_map


@pytest.mark.parametrize(
    "algorithm, byte_fallback", list(product([UNIGRAM, BPE], [True, False]))
)
def test_synthetic_models_match_sentencepiece(tmp_path, algorithm, byte_fallback):
    rng = Random(algorithm)
    pieces = make_random_pieces(rng, algorithm, byte_fallback)
    path = write_model(
        tmp_path / "model", pieces, algorithm, collapses_spaces=not byte_fallback
    )
    assert_matches_sentencepiece(
        path,
        ["".join(rng.choices("aaabbb  é?", k=rng.randrange(30))) for _ in range(500)],
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_user_defined_pieces(tmp_path, algorithm):
    rng = Random(algorithm)
    user_pieces = [
        (text, 0, USER_DEFINED)
        for text in ["<x>", "<x>a", "b<", "▁<y>", "\n", "\n\n", "ababab"]
    ]
    path = write_model(
        tmp_path / "model",
        make_random_pieces(rng, algorithm, True) + user_pieces,
        algorithm,
    )
    fragments = ["a", "b", "ab", "abab", " ", "<x>", "<y>", "<", "\n"]
    assert_matches_sentencepiece(
        path,
        ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1000)],
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_encoding_is_independent_of_segment_length_thresholds(
    tmp_path, monkeypatch, algorithm
):
    rng = Random(algorithm)
    pieces = make_random_pieces(rng, algorithm, True) + [("ababab", 0, USER_DEFINED)]
    model = PieceModel.read(write_model(tmp_path / "model", pieces, algorithm))
    inputs = pa.array(
        ["".join(rng.choices("aaaabbbb é", k=rng.randrange(60))) for _ in range(200)]
    )
    expected = Encoder(model).encode(inputs)
    monkeypatch.setattr("wattmill.llm.transducer._LONG_STRETCH", 3)
    monkeypatch.setattr("wattmill.llm.transducer._LATTICE_CHARACTERS", 7)
    assert Encoder(model).encode(inputs) == expected


@pytest.mark.parametrize("rival_score", [0.39, 0.41])
def test_user_defined_piece_score_scales_with_byte_length(tmp_path, rival_score):
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("▁é", 0, USER_DEFINED),
        ("▁", 0, NORMAL),
        ("é", rival_score, NORMAL),
    ]
    assert_matches_sentencepiece(
        write_model(tmp_path / "model", pieces, UNIGRAM), ["é"]
    )


@pytest.mark.parametrize(
    "name, collapses_spaces",
    list(product(["nfkc", "nmt_nfkc", "nmt_nfkc_cf"], [True, False])),
)
def test_character_maps(tmp_path, name, collapses_spaces):
    rng = Random(name)
    pieces = make_random_pieces(rng, BPE, True) + [
        ("<Ａ>", 0, USER_DEFINED),
        ("Ａ>e", 0, USER_DEFINED),
    ]
    path = write_model(
        tmp_path / "model",
        pieces,
        BPE,
        collapses_spaces,
        load_builtin_character_map(tmp_path, name),
    )
    fragments = [
        *"abAe <>▁Ａﬁ½㌀ﷺ¨ｶﾞ\0\1\t\n\xa0\u0301\u0302\u0323\u1100\u1161\u11a8\u200b\u3000",
        "<Ａ>",
        "Ａ>e",
    ]
    inputs = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2000)]
    assert_matches_sentencepiece(
        path, [*inputs, "e", "\u0301", "\1", "".join(map(chr, range(0xD800)))]
    )
    assert_matches_sentencepiece(path, [""])


def test_character_map_is_applied_on_executors(spark, tmp_path):
    pieces = make_random_pieces(Random(0), BPE, True) + [("<Ａ>", 0, USER_DEFINED)]
    path = write_model(
        tmp_path / "model",
        pieces,
        BPE,
        True,
        load_builtin_character_map(tmp_path, "nmt_nfkc"),
    )
    rows = collect_sorted(
        decode_pieces(
            encode_pieces(make_documents_df(spark, [None, "ab <Ａ>", " Ａ\tﬁ "]), path),
            path,
        )
    )
    assert [(row.decoded_text, row.lossless) for row in rows] == [
        ("", True),
        ("ab <Ａ>", True),
        ("A fi", False),
    ]


@pytest.mark.parametrize(
    "piece, reason",
    [(("x", 0, UNUSED), "unused"), (("x y", 0, USER_DEFINED), "plain space")],
)
def test_rejects_unsupported_model(tmp_path, piece, reason):
    with pytest.raises(ValueError, match=reason):
        PieceModel.read(
            write_model(tmp_path / "model", [("<unk>", 0, UNKNOWN), piece], BPE)
        )


def test_round_trip_through_spark(spark):
    texts = [None, "", " two  spaces ", "🦦\tund Grüße\n", "a▁mark"]
    rows = collect_sorted(
        decode_pieces(
            encode_pieces(make_documents_df(spark, texts), default_piece_model_path()),
            default_piece_model_path(),
        )
    )
    assert [row.decoded_text for row in rows] == ["", *texts[1:4], "a mark"]
    assert [row.lossless for row in rows] == [True] * 4 + [False]


def test_filter_does_not_duplicate_encoding_udf(spark):
    encoded_df = encode_pieces(
        make_documents_df(spark, ["text"]), default_piece_model_path()
    ).filter("lossless AND n_tokens > 0")
    assert get_query_plan(encoded_df).count(") ArrowEvalPython") == 1


def test_decodes_null_control_and_invalid_ids(spark):
    rows = list(enumerate([None, [], [1, 264, 2], [None, -1, 10**12], [3 + 0xFF]]))
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>"),
        default_piece_model_path(),
    )
    assert [row.decoded_text for row in collect_sorted(decoded_df)] == [
        "",
        "",
        "a",
        " ⁇ " * 3,
        "�",
    ]
