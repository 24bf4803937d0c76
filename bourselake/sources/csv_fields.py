"""Split a block of CSV text into an Arrow array of fields, using vectorized operations instead of a per-line loop.

The Spark and Arrow readers either let an unclosed quote consume the following lines or do not report it.
This parser resets the quote state at every record, so a malformed record does not affect the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_COMMA, _QUOTE, _LINE_FEED, _RETURN = b',"\n\r'


def line_feeds(text: bytes) -> np.ndarray:
    """Return the byte offsets of all line feeds."""
    return np.flatnonzero(np.frombuffer(text, np.uint8) == _LINE_FEED)


def find_unbalanced_quote_lines(text: bytes) -> np.ndarray:
    """Return the start offsets of lines with an odd number of quotes. `text` must end with a line feed."""
    line_starts = np.append(0, line_feeds(text)[:-1] + 1)
    return line_starts[
        np.logical_xor.reduceat(np.frombuffer(text, np.uint8) == _QUOTE, line_starts)
    ]


def detect_invalid_utf8(text: bytes, record_ends: np.ndarray) -> np.ndarray:
    """Return a mask of the records with invalid UTF-8: those that shrink when invalid bytes are dropped."""
    valid_bytes = text if text.isascii() else text.decode(errors="ignore").encode()
    if len(valid_bytes) == len(text):
        return np.zeros(len(record_ends), bool)
    cumulative_dropped = (
        record_ends
        - line_feeds(valid_bytes)[np.searchsorted(line_feeds(text), record_ends)]
    )
    return np.diff(cumulative_dropped, prepend=0) > 0


def _compute_in_quotes_mask(
    n_quotes: np.ndarray, is_field_start: np.ndarray, is_record_end: np.ndarray
) -> np.ndarray:
    """Return whether a quoted field is open just before each token (comma, record end or run of quotes).

    An even-length run leaves the quote state unchanged. An odd-length run after a separator toggles it. Any other
    odd-length run resets it to unquoted, because that run either closes a quoted field or is literal text.
    """
    is_odd_run = n_quotes & 1 == 1
    toggle_counts = np.cumsum(is_odd_run & is_field_start, dtype=np.int32)
    toggles_since_reset = toggle_counts - np.maximum.accumulate(
        toggle_counts * (is_record_end | is_odd_run & ~is_field_start)
    )
    return np.roll(toggles_since_reset & 1 == 1, 1)


class _QuotingResult(NamedTuple):
    """Field end offsets, the number of quotes dropped before each, a mask of bytes to keep, and unclosed-quote flags."""

    field_ends: np.ndarray
    quotes_dropped: np.ndarray | int
    is_text: np.ndarray
    unclosed: np.ndarray | bool = False


def _parse_uniform_quoting(
    is_quote: np.ndarray, is_separator: np.ndarray, record_ends: np.ndarray
) -> _QuotingResult | None:
    """Fast path for the two common styles: no fields are quoted, or all are quoted and none contains a quote."""
    quote_offsets = np.flatnonzero(is_quote)
    if not len(quote_offsets):
        return _QuotingResult(np.flatnonzero(is_separator), 0, ~is_separator)
    field_ends = quote_offsets[1::2] + 1
    is_text = ~is_quote
    is_text[field_ends] = False
    fields_are_contiguous = np.array_equal(
        np.append(0, field_ends + 1), np.append(quote_offsets[::2], len(is_quote))
    )
    if (
        fields_are_contiguous
        and is_separator.take(field_ends).all()
        and not is_text.take(record_ends).any()
    ):
        return _QuotingResult(
            field_ends, np.arange(2, len(quote_offsets) + 1, 2, np.int32), is_text
        )
    return None


def _parse_general_quoting(
    data: np.ndarray, is_quote: np.ndarray, is_separator: np.ndarray
) -> _QuotingResult:
    run_boundaries = np.flatnonzero(np.diff(is_quote, prepend=False))
    is_token = is_separator.copy()
    is_token[run_boundaries[::2]] = True
    token_offsets = np.flatnonzero(is_token)
    n_quotes = np.zeros(len(token_offsets), np.int32)
    token_bytes = data.take(token_offsets)
    n_quotes[np.flatnonzero(token_bytes == _QUOTE)] = (
        run_boundaries[1::2] - run_boundaries[::2]
    )
    is_field_start = np.roll(is_separator, 1).take(token_offsets)
    is_record_end = token_bytes == _LINE_FEED
    in_quotes = _compute_in_quotes_mask(n_quotes, is_field_start, is_record_end)
    is_field_end = is_record_end | (token_bytes == _COMMA) & ~in_quotes

    # From each run, drop the quotes that open or close the field and one quote of each escaped pair.
    n_dropped = np.minimum((n_quotes + 2 - in_quotes) >> 1, n_quotes) * (
        in_quotes | is_field_start
    )
    is_text = ~is_token
    multi_drop_runs = np.flatnonzero(n_dropped > 1)
    is_text[token_offsets.compress((n_dropped == 0) & ~is_field_end)] = True
    n_extra = n_dropped[multi_drop_runs] - 1
    is_text[
        np.repeat(token_offsets[multi_drop_runs] + np.cumsum(n_extra), n_extra)
        - np.arange(n_extra.sum())
    ] = False
    field_end_indexes = np.flatnonzero(is_field_end)
    cumulative_dropped = np.cumsum(n_dropped, dtype=np.int32)
    return _QuotingResult(
        token_offsets.take(field_end_indexes),
        cumulative_dropped.take(field_end_indexes),
        is_text,
        in_quotes.compress(is_record_end),
    )


class CsvFields(NamedTuple):
    """Parsed CSV: record `r` has `counts[r]` fields starting at `values[firsts[r]]` and may have an `unclosed` quote."""

    values: pa.Array
    firsts: np.ndarray
    counts: np.ndarray
    unclosed: np.ndarray

    @classmethod
    def split(cls, text: bytes, record_ends: np.ndarray) -> CsvFields:
        """Split and unquote the records ending at the given line feed offsets, the last of which must end the text.

        Quote handling matches Python's `csv` module. Empty fields are null, and the encoding is not validated.
        """
        data = np.frombuffer(text, np.uint8)
        is_separator = data == _COMMA
        is_quote = data == _QUOTE
        is_separator[record_ends] = True
        quoting = _parse_uniform_quoting(
            is_quote, is_separator, record_ends
        ) or _parse_general_quoting(data, is_quote, is_separator)
        field_ends, quotes_dropped, is_text, unclosed = quoting
        last_field_indexes = np.flatnonzero(data.take(field_ends) == _LINE_FEED)
        has_crlf = data.take(record_ends - 1) == _RETURN
        is_text[record_ends[has_crlf] - 1] = False
        lengths = (
            np.diff(field_ends.astype(np.int32) - quotes_dropped, prepend=np.int32(-1))
            - 1
        )
        lengths[last_field_indexes] -= has_crlf
        offsets = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
        buffers = np.packbits(lengths > 0, bitorder="little"), offsets, data[is_text]
        values = pa.Array.from_buffers(
            pa.string(), len(lengths), list(map(pa.py_buffer, buffers))
        )
        counts = np.diff(last_field_indexes, prepend=-1)
        return cls(
            values,
            last_field_indexes + 1 - counts,
            counts,
            np.broadcast_to(unclosed, len(record_ends)),
        )

    def column(self, field_indexes: np.ndarray) -> pa.Array:
        """Return the field at the given index of each record, or null if the index is negative or out of range."""
        return self.values.take(
            pa.array(
                self.firsts + field_indexes,
                mask=(field_indexes < 0) | (field_indexes >= self.counts),
            )
        )
