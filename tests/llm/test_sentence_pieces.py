"""Tests for SentencePiece encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.llm import queries
from bourselake.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from bourselake.llm.piece_viterbi import Segmenter
from bourselake.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import make_df, keeps_clashes, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\n\tb\r\n",
    "<s> <0x41> <unk>",
    "日本語 🦩 ß\x00",
    " " * 70 + "=" * 99,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.default_piece_model()
    )


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(PieceModel.load(queries.default_piece_model()))


@settings(deadline=None, max_examples=1000)
@given(
    st.text(min_size=1)
    | st.text("aeinrst -=.\n*é", min_size=1, max_size=80)
    | st.text("-= ", min_size=1)
)
def test_viterbi_search_matches_bpe_encoding(library, segmenter, text):
    assert segmenter.encode([library.normalize(text)])[0].tolist() == library.encode(
        text
    )


def test_round_trip_of_edge_case_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 40_000,
        "many words " * 250_000,
        "a▁b",
    ]
    docs = with_clashing_columns(make_df(spark, list(enumerate(texts)))).selectExpr(
        "*", "'x' AS token_ids", "'y' AS n_tokens"
    )
    encoded = encode_pieces(docs, queries.default_piece_model())
    rows = decode_pieces(encoded, queries.default_piece_model()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (
            row.token_ids == library.encode(text)
            and row.n_tokens == len(row.token_ids)
            and keeps_clashes(row)
        )
        assert row.text == text.replace("▁", " ") and row.round_trip == (
            "▁" not in text
        )


def test_decodes_null_special_and_invalid_token_ids(spark, library):
    word_ids = library.encode("word")
    token_id_lists = [
        None,
        [],
        [1, *word_ids, *word_ids, 2],
        [0, *word_ids],
        [3 + 0xFF],
        [None],
        [-5],
        [10**6],
    ]
    df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "number int, token_ids array<int>"
    )
    texts = [
        row.text
        for row in decode_pieces(df, queries.default_piece_model())
        .orderBy("number")
        .collect()
    ]
    assert texts == [
        "",
        "",
        "word word",
        library.decode([0, *word_ids]),
        "�",
        *[library.decode([0])] * 3,
    ]


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    def encode_field(field_number, data):
        return bytes([field_number << 3 | 2, len(data)]) + data

    # Write a synthetic vocabulary with random scores in the SentencePiece protobuf format.
    rng = random.Random(2)
    pieces = {
        "▁",
        "a",
        "b",
        "b▁a",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)),
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(
        b"".join(
            encode_field(
                1,
                encode_field(1, piece.encode())
                + b"\x15"
                + struct.pack("<f", -rng.uniform(1, 9))
                + bytes([0x18, piece_type]),
            )
            for piece, piece_type in [
                ("<unk>", UNKNOWN),
                *((piece, NORMAL) for piece in sorted(pieces)),
            ]
        )
    )
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aaabbbcc z", k=rng.randrange(40))) for _ in range(300)
    ]
    for row in encode_pieces(
        make_df(spark, list(enumerate(texts))), str(path)
    ).collect():
        # Ignore order, since the same pieces in a different order form an equally likely segmentation.
        assert sorted(row.token_ids) == sorted(library.encode(row.text))
        assert library.decode(row.token_ids) == library.decode(library.encode(row.text))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_pieces(make_df(spark, []), queries.default_piece_model()).collect() == []
    )


def test_query_token_ids_match_library(spark, sample_dir, library):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.sentence_piece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: library.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(row.round_trip for row in rows)
