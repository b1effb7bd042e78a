import struct
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from paytally.llm import piece_model, queries
from paytally.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from paytally.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from paytally.llm.tables import read_piece_model
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, create_df, collect_rows

FRAGMENTS = "a b ab c abc the é ▁ \n \t \x00 😀 梦 𒀀 ﬁ Ａ 12 . <s> <unk> <0x41>".split(
    " "
)
FRAGMENTS += [" ", " " * 17]


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_serialized_model(
    algorithm: int, byte_fallback: bool, normalize: bool
) -> bytes:
    """Serialize a tiny model with synthetic scores. ``normalize`` applies NFKC and collapses spaces."""
    rng = Random(1)
    normal_pieces = "▁ a b c t h e f i A ab bc abc ▁a ▁ab th the ▁the ca fi".split()
    # In a unigram model, this piece would give a run of spaces several optimal segmentations.
    normal_pieces += ["▁▁"] * (algorithm == BPE)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(2, 9), NORMAL) for text in normal_pieces]
    serialized_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    nfkc_spec = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        if normalize
        else b""
    )
    trainer_spec = encode_protobuf_field(
        2,
        encode_protobuf_field(3, algorithm) + encode_protobuf_field(35, byte_fallback),
    )
    whitespace_spec = encode_protobuf_field(
        3,
        encode_protobuf_field(3, True)
        + encode_protobuf_field(4, normalize)
        + encode_protobuf_field(5, True),
    )
    return b"".join(serialized_pieces) + nfkc_spec + trainer_spec + whitespace_spec


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def original(model):
    return SentencePieceProcessor(model_proto=model.proto)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
)
def test_arbitrary_text_matches_reference_ids_and_round_trips(codec, original, texts):
    ids, parity = codec.encode(pa.array(texts, pa.string()))
    expected = [original.encode(text) for text in texts]
    assert ids.to_pylist() == expected and parity.all()
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("tidy", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_model_variants_match_reference(algorithm, byte_fallback, tidy):
    proto = build_serialized_model(algorithm, byte_fallback, tidy)
    rng = Random(2)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 12))) for _ in range(400)
    ]
    codec = PieceCodec(PieceModel.parse(proto))
    reference = SentencePieceProcessor(model_proto=proto)
    ids, parity = codec.encode(pa.array(texts))
    assert [text for text, is_match in zip(texts, parity) if not is_match] == []
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_parity_mismatch_is_flagged_and_falls_back_to_reference():
    # One piece is deliberately corrupted for the test.
    model = PieceModel.parse(build_serialized_model(BPE, True, False))
    piece_id = [text for text, _, _ in model.pieces].index("fi")
    model.pieces[piece_id] = ("if", *model.pieces[piece_id][1:])
    ids, parity = PieceCodec(model).encode(pa.array(["abc", "if"]))
    assert parity.tolist() == [True, False]
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model.proto).encode(
        ["abc", "if"]
    )


def test_rejects_corrupt_and_unsupported_models(model):
    user_defined_piece = encode_protobuf_field(
        1,
        encode_protobuf_field(1, b"<sep>")
        + encode_protobuf_field(3, piece_model.USER_DEFINED),
    )
    for proto in (b"", b"<html>", model.proto[:1001], model.proto + user_defined_piece):
        with pytest.raises(ValueError):
            PieceModel.parse(proto)


def test_edge_case_rows_round_trip(spark, model, original):
    rows = [*make_edge_case_rows(), (1, "a▁b")]
    encoded_df = encode_pieces(create_documents_df(spark, rows), model)
    expected = [
        (doc_id, original.encode(text or ""), text != "a▁b") for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, len(ids), ids, True, is_lossless)
            for doc_id, ids, is_lossless in expected
        ],
    )
    expected_texts = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert_rows_equal(decode_pieces(encoded_df, model), expected_texts)
    assert (
        collect_rows(
            decode_pieces(encode_pieces(create_documents_df(spark, []), model), model)
        )
        == []
    )


def test_decodes_edge_case_token_ids(spark, model, original):
    word_ids = original.encode("word")
    incomplete_utf8_id = original.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 99_999],
        [incomplete_utf8_id],
    ]
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", enumerate(id_sequences)
    )
    decoded_df = decode_pieces(encoded_df, model)
    assert_rows_equal(
        decoded_df, enumerate(["", "", "word", "word" + " ⁇ " * 3, "\ufffd"])
    )


def test_query_matches_reference_on_full_documents(spark, data_dir, original):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = zip(table["doc_id"], original.encode(table["text"]))
    assert_rows_equal(
        queries.sentencepiece_tokens(spark, data_dir),
        [(doc_id, len(ids), ids, True, True) for doc_id, ids in expected],
    )
