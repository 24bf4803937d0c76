"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from bourselake.llm.arrays import combine, sizes_to_offsets, concat_ranges

_SPACE = ord(" ")

# Byte translation tables that map every separator to a space. The first two split words on ASCII whitespace; the
# third splits on any non-alphanumeric ASCII character. The last two also lowercase A-Z.
VERBATIM = bytes(_SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def sliding_reduce(
    values: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of `width` values, by default to its hash, in O(log width) steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte offset `text_starts[t]` and contains `counts[t]`
    words, starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *self.texts, b" " * 8]).translate(translation_table)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.texts)])
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine(
            lengths, chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            combine(offsets << 32, tail), sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index of each `width`-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def excerpt(self, text_idx: int, start: int, end: int) -> bytes:
        """Return a text's original bytes from word `start` (inclusive) to word `end` (exclusive)."""
        base = self.bounds[text_idx]
        offset = self.text_starts[text_idx]
        return self.texts[text_idx][
            self.starts[base + start] - offset : self.ends[base + end - 1] - offset
        ]
