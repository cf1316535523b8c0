"""Compare the encoder with the sentencepiece library, using the standard model and variants of it."""

from __future__ import annotations

import hashlib
from functools import cache

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from milepost.llm.pieces import PieceCodec, decode_ids, encode_texts, load_model
from milepost.llm.queries import token_report
from tests.llm.corpus import make_documents, table

EDGE_CASE_STRINGS = [
    *" \t\n\r\0▁aé😀ﬁ㈱½\u00a0\u200b\u0301\ufeff\ufffd´ｶﾞ한",
    "  ",
    "the ",
    "<s>",
    "<0x41>",
    "ＸＹ",
    "\u1112\u1161\u11ab",
]


@cache
def codec_and_library(variant: str) -> tuple[PieceCodec, SentencePieceProcessor]:
    proto = sentencepiece_model_pb2.ModelProto.FromString(load_model())
    if "rules" in variant:
        spec = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_normalizer_spec()
        proto.normalizer_spec.precompiled_charsmap = (
            type(proto.normalizer_spec).FromString(spec).precompiled_charsmap
        )
    proto.normalizer_spec.remove_extra_whitespaces = "tidy" in variant
    proto.trainer_spec.treat_whitespace_as_suffix = "suffix" in variant
    proto.normalizer_spec.add_dummy_prefix = "no prefix" not in variant
    if "symbol" in variant:
        proto.pieces.add(piece="ＸＹ", type=proto.SentencePiece.USER_DEFINED)
    if "unknown" in variant:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return PieceCodec(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.mark.parametrize(
    "variant",
    [
        "as it is",
        "no prefix",
        "rules",
        "tidy",
        "rules tidy symbol",
        "rules tidy suffix",
        "unknown",
    ],
)
@settings(max_examples=400, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=25
    )
)
def test_ids_spans_and_decoding_match_sentencepiece(variant, parts):
    (codec, reference), text = codec_and_library(variant), "".join(parts)
    ids, offsets = codec.encode(
        [b"before  ", text.encode(), b"", *map(str.encode, parts)]
    )[1]
    pieces = reference.encode_as_proto(text.encode()).pieces
    assert ids.tolist() == reference.encode(text)
    assert list(zip(offsets, offsets[1:])) == [
        (piece.begin, piece.end) for piece in pieces
    ]
    assert codec.decode(ids) == reference.decode(ids.tolist())


@pytest.mark.parametrize(
    "variant", ["rules", "rules tidy", "rules suffix", "rules no prefix"]
)
def test_text_normalized_to_empty_matches_sentencepiece(variant):
    (codec, reference), source = codec_and_library(variant), b"\x1f"
    ((ids, offsets),) = codec.encode([source])
    pieces = reference.encode_as_proto(source).pieces
    assert list(zip(ids, offsets, offsets[1:])) == [
        (piece.id, piece.begin, piece.end) for piece in pieces
    ]


def test_token_offsets_map_to_bytes_before_normalization():
    (codec, reference), source = (
        codec_and_library("rules tidy"),
        "  The   ﬁrst".encode(),
    )
    ((ids, offsets),) = codec.encode([source])
    assert [reference.id_to_piece(int(token_id)) for token_id in ids] == [
        "▁the",
        "▁first",
    ]
    assert [source[start:end].decode() for start, end in zip(offsets, offsets[1:])] == [
        "The",
        "   ﬁrst",
    ]


def test_report_digests_match_sentencepiece(spark, data_dir):
    texts = (
        pd.read_parquet(data_dir / "sf0.01" / "documents.parquet")
        .set_index("doc_id")
        .text
    )
    reference = codec_and_library("as it is")[1]
    report = token_report(spark, str(data_dir / "sf0.01")).collect()
    assert len(report) == len(texts)
    for row in report:
        ids = reference.encode(texts[row.doc_id])
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), reference.decode(ids))
        ]
        assert row[1:] == (len(ids), *digests, len(texts[row.doc_id].encode()))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "wörd 😀\n" * 150_000),
        (5, "x" * 200_000),
        (6, "a"),
        (6, "a"),
        (None, "b"),
    ]
    encoded_df = encode_texts(
        make_documents(spark, rows), load_model(), keep=["doc_id", "ids", "size"]
    )
    assert encoded_df.columns == ["doc_id", "size", "ids", "bounds"]
    decoded = sorted(
        map(tuple, decode_ids(encoded_df, load_model()).collect()), key=str
    )
    assert decoded == [(doc_id, text or "") for doc_id, text in rows]


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = table(
        spark,
        [(1, None), (2, [None]), (3, [-1]), (4, [32_000]), (5, [])],
        "doc_id bigint, ids array<int>",
    )
    assert [
        row.text for row in decode_ids(ids_df, load_model()).orderBy("doc_id").collect()
    ] == [None] * 4 + [""]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(make_documents(spark, []), load_model(), decode=True).collect()
        == []
    )
