"""Tests for SentencePiece parity and round trips. The texts and small models are synthetic."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from footfall.llm import tokenization
from footfall.llm.piece_model import PieceType, PieceModel
from footfall.llm.queries import document_tokens
from footfall.llm.tokenization import (
    PieceDecoder,
    PieceEncoder,
    decode_tokens,
    encode_texts,
    read_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    changed_columns,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab c\n\t.,1é▁中🙂ﬁ\x00",
    "  ",
    " " * 20,
    "the",
    "<s>",
    "<unk>",
    "<0x41>",
    "[sep]",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def model(spark) -> bytes:
    return read_model(spark)


def encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_unigram_model(byte_fallback: bool, normalization_rule: str) -> bytes:
    """Build a small serialized unigram model, with scores chosen so no two segmentations tie."""
    pieces = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("[sep]", 0, PieceType.USER_DEFINED),
    ]
    vocab = "▁ a b c t h e . ▁a ab bc ▁the th he ▁abc f i fi".split()
    pieces += [
        (text, -((n + 3) ** 0.7), PieceType.NORMAL) for n, text in enumerate(vocab)
    ]
    if byte_fallback:
        pieces += [(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    serialized_pieces = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    normalizer = SentencePieceNormalizer(
        rule_name=normalization_rule, **options
    ).serialized_normalizer_spec()
    return (
        serialized_pieces
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, 1) + encode_protobuf_field(35, int(byte_fallback)),
        )
        + encode_protobuf_field(3, normalizer)
    )


def assert_parity(model_proto: bytes) -> None:
    encoder = PieceEncoder(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    tokenizer = encoder.model.tokenizer()
    decoder = PieceDecoder(encoder.model)

    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    @given(TEXTS)
    def check(texts):
        expected = reference.encode(texts)
        ids, parity = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in ids] == expected and parity.all()
        assert [tokenizer.encode(text).ids for text in texts] == expected
        assert decoder.decode(ids).to_pylist() == [
            reference.decode(row) for row in expected
        ]

    check()


def test_rebuilt_bpe_model_matches_sentencepiece(model):
    assert_parity(model)


@pytest.mark.parametrize(
    "byte_fallback, rule", [(True, "identity"), (False, "nmt_nfkc")]
)
def test_rebuilt_unigram_model_matches_sentencepiece(byte_fallback, rule):
    assert_parity(build_unigram_model(byte_fallback, rule))


def test_parity_check_detects_backend_mismatch(model, monkeypatch):
    monkeypatch.setattr(PieceModel, "_bpe", PieceModel._unigram)
    _, parity = PieceEncoder(model).encode(pa.array(["a", generate_prose(1, 200)]))
    assert parity.tolist() == [True, False]


def test_parity_check_detects_invalid_split_points(model, monkeypatch):
    monkeypatch.setattr(tokenization, "_cut_table", lambda _: np.ones((256, 256), bool))
    _, parity = PieceEncoder(model).encode(pa.array(["", generate_prose(1, 200)]))
    assert parity.tolist() == [True, False]


def test_sample_matches_sentencepiece_and_round_trips(spark, sample, model):
    texts = stored(sample, "documents")
    tokens = document_tokens(spark, sample)
    expected = SentencePieceProcessor(model_proto=model).encode(list(texts.values()))
    columns = "token_ids", "n_tokens", "parity", "round_trip", "text"
    assert collect_by_id(decode_tokens(tokens, model), *columns) == {
        doc_id: (ids, len(ids), True, True, texts[doc_id])
        for doc_id, ids in zip(texts, expected)
    }


def test_handles_edge_case_rows(spark, model):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 150_000), "a" * 50_000])
    ) | {None: "no id"}
    rows = [*texts.items(), *texts.items(), (99, "a▁b")]
    encoded = encode_texts(with_conflicting_columns(make_documents(spark, rows)), model)
    decoded = decode_tokens(encoded, model).select(
        "doc_id", "text", "parity", "round_trip"
    )
    expected = {doc_id: (text or "", True, True) for doc_id, text in texts.items()}
    actual = collect_by_id(decoded.distinct(), "text", "parity", "round_trip")
    assert actual == expected | {99: ("a b", True, False)}
    assert changed_columns(encoded) == {"token_ids"}


def test_decode_handles_edge_case_and_invalid_token_ids(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    valid_sequences = [
        [],
        [1, *reference.encode("a b"), 2],
        [0],
        reference.encode("🦩")[:-1],
    ]
    rows = list(
        enumerate([*valid_sequences, None, [5, None], [-1], [reference.vocab_size()]])
    )
    decoded = decode_tokens(
        spark.createDataFrame(rows, "doc_id int, token_ids array<long>"), model
    )
    expected = [*map(reference.decode, valid_sequences), None, None, None, None]
    assert collect_by_id(decoded, "text") == dict(enumerate(expected))


def test_handles_empty_input_and_rejects_corrupt_model(spark, model):
    assert encode_texts(make_documents(spark, {}), model).collect() == []
    with pytest.raises(ValueError, match="damaged"):
        encode_texts(make_documents(spark, {}), model[:-3])
