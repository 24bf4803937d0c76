"""Exact distinct counts of integers using 64-bit bitmaps.

Group by `bitmap_word_index` and aggregate with `bitmap_agg`. Duplicates are removed map-side, and runs of
consecutive values, such as line numbers or dates, are shuffled as one row per 64-bit word.
"""

from __future__ import annotations


def bitmap_word_index(value: str) -> str:
    """Return the index of the 64-bit bitmap word that contains the value."""
    return f"shiftright({value}, 6)"


def bitmap_agg(value: str, condition: str = "true") -> str:
    """Aggregate the values of one word into a 64-bit bitmap, using only rows that satisfy `condition`."""
    return f"coalesce(bit_or(IF({condition}, shiftleft(1L, {value} & 63), 0L)), 0L)"
