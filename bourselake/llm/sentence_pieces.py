"""Encode text as SentencePiece token ids and decode ids back to text. Neither operation shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import to_list_array, group_indices, find_runs
from bourselake.llm.frames import chunks, with_computed_columns
from bourselake.llm.piece_model import CONTROL, SPACE_MARK, UNKNOWN, PieceModel
from bourselake.llm.piece_viterbi import Segmenter
from bourselake.llm.words import to_utf8_bytes

# Encoding needs about 30 bytes of memory per character, so it uses smaller chunks than other operators.
_ENCODE_CHUNK_BYTES = 1 << 20
_DECODE_CHUNK_IDS = 1 << 20


def _normalize_texts(model: PieceModel, texts: list[str]) -> list[str]:
    """Apply the model's normalization rules. The library is only needed for models that rewrite characters."""
    if not model.keeps_text:
        return sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        ).normalize(texts)
    prefix = SPACE_MARK * model.adds_space
    return [text and prefix + text.replace(" ", SPACE_MARK) for text in texts]


class _Decoder:
    """Decodes lists of token ids to UTF-8 bytes with one vectorized lookup per chunk."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        # A text's first piece uses a second copy of the lookup table, without the leading space added by encoding.
        first_piece_surfaces = [
            (
                surface[1:]
                if model.adds_space and piece.startswith(SPACE_MARK)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self.surfaces = pa.array(surfaces + first_piece_surfaces, pa.binary())
        self.visible = np.array(model.types) != CONTROL
        self.unknown_id = model.types.index(UNKNOWN)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        ids = np.where((ids >= 0) & (ids < len(self.visible)), ids, self.unknown_id)
        visible_indices = np.flatnonzero(self.visible[ids])
        ids[
            visible_indices[find_runs(group_indices(sizes)[visible_indices])[0]]
        ] += len(self.visible)
        return pc.binary_join(
            to_list_array(self.surfaces.take(ids), sizes), b""
        ).to_pylist()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize `text` and add the `token_ids`, `n_tokens` and `round_trip` columns.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. Null or empty text has no tokens.
    `round_trip` is true if decoding reproduces the text exactly. With byte fallback and no normalization, it is false
    only for text that contains U+2581, which decodes to a space, or invalid UTF-8. Rows are encoded independently and
    are not deduplicated.
    """
    model = PieceModel.load(model_path)
    segmenter = Segmenter(model)
    decoder = _Decoder(model)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        texts = to_utf8_bytes(chunk["text"])
        ids, sizes = segmenter.encode(
            _normalize_texts(model, [text.decode(errors="replace") for text in texts])
        )
        round_trip = [
            decoded == text for decoded, text in zip(decoder.decode(ids, sizes), texts)
        ]
        return {
            "token_ids": to_list_array(ids, sizes),
            "n_tokens": sizes,
            "round_trip": round_trip,
        }

    output_schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    chunker = partial(chunks, chunk_bytes=_ENCODE_CHUNK_BYTES)
    return with_computed_columns(
        docs, {"text": F.col("text")}, encode_chunk, output_schema, chunker
    )


def _id_counts(batch: pa.RecordBatch) -> np.ndarray:
    return batch["ids"].value_lengths().fill_null(0).to_numpy()


def _id_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, size in zip(
            *find_runs(np.cumsum(_id_counts(batch)) // _DECODE_CHUNK_IDS)
        ):
            yield batch.slice(start, size)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    A null or empty list decodes to an empty string. Control tokens are skipped, null or out-of-vocabulary ids map to
    the unknown token, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _Decoder(PieceModel.load(model_path))

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        texts = decoder.decode(
            chunk["ids"].flatten().fill_null(-1).to_numpy(), _id_counts(chunk)
        )
        return {"text": [text.decode(errors="replace") for text in texts]}

    return with_computed_columns(
        df, {"ids": F.col("token_ids")}, decode_chunk, "text string", _id_chunks
    )
