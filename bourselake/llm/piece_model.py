"""Load the vocabulary and settings of a trained SentencePiece model."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# The piece types and model types of the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# The character that represents a space inside pieces.
SPACE_MARK = "▁"


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while True:
        byte = stream.read(1)[0]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with its settings and the serialized model."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    model_type: int
    adds_space: bool
    keeps_text: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model file. It is serialized with tasks, so executors need no access to the path."""
        serialized = Path(path).read_bytes()
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        types = tuple(entry.get(3, NORMAL) for entry in entries)
        model_type = trainer.get(3, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or {USER_DEFINED, UNUSED} & set(types)
            or trainer.get(24)
        ):
            raise ValueError(
                f"{path} is no unigram or BPE model with only plain pieces and leading spaces."
            )
        return cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=types,
            model_type=model_type,
            adds_space=bool(normalizer.get(3, True)),
            keeps_text=not normalizer.get(2)
            and not normalizer.get(4, True)
            and bool(normalizer.get(5, True)),
            serialized=serialized,
        )

    def surfaces(self) -> list[bytes]:
        """Return the UTF-8 bytes that each id decodes to."""
        overrides = {CONTROL: "", UNKNOWN: " ⁇ "}
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else overrides.get(piece_type, piece).replace(SPACE_MARK, " ").encode()
            )
            for piece, piece_type in zip(self.pieces, self.types)
        ]
