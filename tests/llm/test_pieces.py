"""Parity tests between the rebuilt tokenizers and SentencePiece."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from orderlens.llm import pieces
from orderlens.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from orderlens.llm.pieces import (
    PARITY_PROBES,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from orderlens.llm.queries import PIECE_MODEL, token_sequences
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    index_by_doc_id,
    read_table_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def field(number, value):
    """Encode an integer, float or bytes value as a protobuf field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    return encode_varint(8 * number) + encode_varint(int(value))


def build_synthetic_model(algorithm, byte_fallback=True, normalizer=b"", seed=1):
    """Serialize a small, untrained SentencePiece model with random scores."""
    rng = random.Random(seed)
    tokens = {rng.choice("ab▁") + "".join(rng.sample("abcdé", 2)) for _ in range(40)}
    tokens |= set("abcdé▁<>s")
    # Exclude pieces such as "bb", which would give "bbb" two equally scored segmentations.
    tokens |= {token[:2] for token in tokens if len(set(token[:2])) == 2} | {"a▁"}
    entries = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [(token, -rng.uniform(2, 9), NORMAL) for token in sorted(tokens)]
    vocabulary = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k))
        for t, s, k in entries
    )
    trainer_spec = field(2, field(3, algorithm) + field(35, byte_fallback))
    return b"".join(vocabulary) + trainer_spec + field(3, normalizer)


def random_texts():
    rng = random.Random(5)
    fragments = [*"aabbccdé    \n\t.1東🙂Ａﬁ ", " " * 13, "the", "<s>", "<0x61>"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500))
    return [*PARITY_PROBES, *texts]


NFKC = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
MODELS = {
    "given": MODEL_PATH.read_bytes(),
    "lossless unigram": build_synthetic_model(UNIGRAM, normalizer=field(4, False)),
    "unigram with NFKC": build_synthetic_model(
        UNIGRAM, normalizer=NFKC + field(3, True) + field(4, True) + field(5, True)
    ),
    "unigram without bytes": build_synthetic_model(UNIGRAM, byte_fallback=False),
    "merges without prefix": build_synthetic_model(
        BPE, False, field(3, False) + field(4, False)
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_encode_and_decode_match_sentencepiece(name, monkeypatch):
    monkeypatch.setattr(pieces, "_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr(pieces, "_FRAGMENTS_AT_ONCE", 300)
    reference = SentencePieceProcessor(model_proto=MODELS[name])
    texts = random_texts()
    expected = reference.encode(texts)
    codec = PieceCodec(MODELS[name])
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("token_ids").to_pylist() == expected
    assert all(encoded.field("parity").to_pylist())
    decoded = codec.decode(encoded.field("token_ids"))
    assert decoded.to_pylist() == [reference.decode(ids) for ids in expected]
    tokenizer = PieceModel.parse(MODELS[name]).tokenizer()
    assert [encoding.ids for encoding in tokenizer.encode_batch(texts)] == expected


def test_exported_tokenizer_round_trips():
    tokenizer = PieceModel.parse(MODELS["given"]).tokenizer()
    texts = random_texts()
    assert (
        tokenizer.decode_batch(
            [encoding.ids for encoding in tokenizer.encode_batch(texts)]
        )
        == texts
    )


def test_parity_is_false_exactly_when_ids_differ_from_sentencepiece():
    codec = PieceCodec(build_synthetic_model(UNIGRAM))
    texts = pa.array(random_texts())
    expected = codec.encode(texts).field("token_ids").to_pylist()
    codec._segmenter = PieceModel.parse(build_synthetic_model(BPE)).segmenter()
    rows = codec.encode(texts).to_pylist()
    assert all(
        row["parity"] == (row["token_ids"] == ids) for row, ids in zip(rows, expected)
    )
    assert {row["parity"] for row in rows} == {True, False}


@pytest.mark.parametrize(
    "data",
    [b"", b"no model", build_synthetic_model(UNIGRAM)[:-12], build_synthetic_model(3)],
    ids=["empty", "text", "cut off", "word model"],
)
def test_rejects_corrupt_and_unsupported_models(data):
    with pytest.raises(ValueError):
        PieceModel.parse(data)


def test_edge_case_rows_round_trip(spark):
    codec = PieceCodec.load(spark, str(MODEL_PATH))
    encoded_df = encode_documents(
        with_conflicting_columns(table(spark, EDGE_CASE_DOCS), "token_ids"), codec
    )
    actual = collect_rows(
        decode_documents(encoded_df, codec), "doc_id", "text", "parity", "round_trip"
    )
    assert_same_rows(
        actual, [(i, text or "", True, True) for i, text, *_ in EDGE_CASE_DOCS]
    )


def test_handles_invalid_token_sequences_and_lossy_round_trips():
    codec = PieceCodec(MODELS["given"])
    reference = SentencePieceProcessor(str(MODEL_PATH))
    truncated_ids = [
        1,
        *reference.encode("the"),
        *map(reference.piece_to_id, ["<0xF0>", "<0x9F>"]),
        0,
        2,
    ]
    ids = pa.array(
        [truncated_ids, None, [None], [-1], [32_000], []], pa.list_(pa.int32())
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(truncated_ids),
        None,
        None,
        None,
        None,
        "",
    ]
    (encoded,) = codec.encode(pa.array(["a▁ b"])).to_pylist()
    assert (
        encoded["token_ids"] == reference.encode("a▁ b") and not encoded["round_trip"]
    )


def test_corpus_token_ids_match_sentencepiece(spark, shop_tables):
    reference = SentencePieceProcessor(str(MODEL_PATH))
    ids_by_doc = {
        n: reference.encode(text)
        for n, text in read_table_by_id(shop_tables, "documents", "text").items()
    }
    expected = {
        n: (token_ids, len(token_ids), True, True)
        for n, token_ids in ids_by_doc.items()
    }
    result_df = token_sequences(spark, shop_tables)
    assert (
        index_by_doc_id(result_df, "token_ids", "n_tokens", "parity", "round_trip")
        == expected
    )
