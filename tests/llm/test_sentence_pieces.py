"""Test SentencePiece encoding and decoding against the library and naive BPE. Edge-case texts are synthetic."""

import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shorelens.llm import queries
from shorelens.llm.backtracking import BacktrackingTokenizer
from shorelens.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
    load_sentencepiece_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_texts
from tests.support.rows import assert_same_rows

SPECIAL_TOKENS = ["<turn>", "<turn>user", "</turn>", "[x]▁", "▁▁\t", "\n\n", "(.*)"]
MODEL_VARIANTS = [
    "as published",
    "no leading space",
    "trimmed",
    "markers",
    "no bytes",
    "no leading space, trimmed, markers, no bytes",
    "folded",
    "folded, trimmed, markers, no bytes, rewritten back",
]


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(
        os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE
    ).read_bytes()


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def codec_and_library(
    definition, request
) -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    model = ModelProto.FromString(definition)
    piece_types = ModelProto.SentencePiece
    model.normalizer_spec.add_dummy_prefix = "no leading space" not in request.param
    model.normalizer_spec.remove_extra_whitespaces = "trimmed" in request.param
    if "folded" in request.param:
        model.normalizer_spec.precompiled_charsmap = build_normalization_charsmap(
            rule_name="nmt_nfkc_cf"
        )
        model.pieces.add(piece="<TURN>", type=piece_types.USER_DEFINED)
    if "rewritten back" in request.param:
        denormalizer = model.denormalizer_spec
        denormalizer.precompiled_charsmap = build_normalization_charsmap(
            rule_name="nfkc_cf"
        )
        denormalizer.add_dummy_prefix = denormalizer.remove_extra_whitespaces = (
            denormalizer.escape_whitespaces
        ) = False
    if "markers" in request.param:
        for entry in model.pieces:
            if entry.piece in ("ing", "▁the", "="):
                entry.type = piece_types.USER_DEFINED
        for token in SPECIAL_TOKENS:
            model.pieces.add(piece=token, type=piece_types.USER_DEFINED)
    if "no bytes" in request.param:
        model.trainer_spec.byte_fallback = False
        first_byte_id = [entry.type for entry in model.pieces].index(piece_types.BYTE)
        del model.pieces[first_byte_id : first_byte_id + 256]
    return SentencePieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def build_normalization_charsmap(rule_name: str) -> bytes:
    serialized_model = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    return ModelProto.FromString(serialized_model).normalizer_spec.precompiled_charsmap


def apply_bpe_merges(text: str, scores: dict[str, float]) -> list[str]:
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def test_round_trip_query_matches_library(spark, corpus_dir, definition):
    processor = SentencePieceProcessor(model_proto=definition)
    result_df = queries.piece_round_trip(spark, corpus_dir)
    expected = []
    for doc_id, text in read_document_texts(corpus_dir):
        ids = processor.encode(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), processor.decode(ids))
        ]
        expected.append(
            dict(zip(result_df.columns, [doc_id, len(ids), *digests], strict=True))
        )
    assert_same_rows(result_df, expected)


def test_backtracking_matches_naive_bpe_with_tied_unordered_and_unreachable_pieces():
    rng = random.Random(0)
    for size in range(300):
        scores = {
            "".join(rng.choices("abc", k=rng.randint(1, 5))): rng.randint(-6, 0)
            for _ in range(size // 2)
        }
        tokenizer = BacktrackingTokenizer(scores)
        for length in range(30):
            text = "".join(rng.choices("abcd", weights=[9, 5, 3, 1], k=length))
            assert tokenizer.split(text) == apply_bpe_merges(text, scores)


def test_encode_matches_library_for_arbitrary_bytes(codec_and_library):
    codec, processor = codec_and_library
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(token_id).encode() for token_id in range(len(processor))
    ]
    edge_cases = [
        b" ",
        b" " * 17,
        b"\n",
        b"\0",
        b"=" * 9,
        b"\xff",
        b"\xe2\x96",
        b"\xed\xa0\x80",
        "\U0001f6a4".encode(),
    ]
    texts = [
        b"".join(
            rng.choice(rng.choice([pieces, pieces, edge_cases])) for _ in range(i % 9)
        )
        for i in range(20_000)
    ]
    special_token_cases = [
        *edge_cases,
        *(
            part.encode()
            for part in (*SPECIAL_TOKENS, "<tu", "rn>", "[x]", "▁", "\t", "thing")
        ),
    ]
    texts += [
        b"".join(rng.choices(special_token_cases, k=i % 7)) for i in range(10_000)
    ]
    normalization_cases = [
        *special_token_cases,
        b"<TURN>",
        *(character.encode() for character in "ﬁＡe\u0301¨\u3000\x01\ufffd"),
    ]
    texts += [b"".join(rng.choices(normalization_cases, k=i % 7)) for i in range(5000)]
    texts += [
        *pieces,
        *(b"a" + b" " * size + b"b" for size in range(100)),
        b" " * 3001,
        b"-" * 3001,
        b"ab" * 20_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        processor.encode(text) for text in texts
    ]


def test_decode_matches_library_for_arbitrary_ids(codec_and_library):
    codec, processor = codec_and_library
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "b",
        "é",
        "▁the",
        *SPECIAL_TOKENS[2:5],
    ]
    pieces += [
        f"<0x{byte:02X}>"
        for byte in (0, 0x20, 0x41, 0x81, 0x96, 0xA9, 0xC3, 0xE2, 0xED, 0xF0, 0xFF)
    ]
    rng = random.Random(0)
    token_ids = [processor.piece_to_id(piece) for piece in pieces]
    sequences = [rng.choices(token_ids, k=i % 7) for i in range(30_000)] + [
        [token_id] for token_id in range(len(processor))
    ]
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        processor.decode(ids) for ids in sequences
    ]
    with pytest.raises(ValueError, match=f"from 0 to {len(processor) - 1}"):
        codec.decode(pa.array([[len(processor)]]))


@pytest.mark.parametrize("texts", [[b""], [b"", b""], [b" "], [b"a"]])
def test_round_trip_of_empty_and_single_character_texts(codec_and_library, texts):
    codec, processor = codec_and_library
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        processor.decode(ids) for ids in encoded.to_pylist()
    ]


def test_encoded_documents_decode_to_original_text(spark):
    model = load_sentencepiece_model(spark, queries.SENTENCEPIECE_MODEL_FILE)
    encoded_df = encode_documents(documents(spark, EDGE_CASE_TEXTS), model).union(
        spark.sql("SELECT -1, NULL")
    )
    expected = {
        doc_id: text or ""
        for doc_id, text in enumerate([None, *EDGE_CASE_TEXTS], start=-1)
    }
    assert dict(decode_documents(encoded_df, model).collect()) == expected


def test_rejects_non_bpe_model(definition):
    model = ModelProto.FromString(definition)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="not of type BPE"):
        SentencePieceCodec(model.SerializeToString())
