"""Formulas and token padding for interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from bourselake.llm.arrays import sizes_to_offsets, concat_ranges
from bourselake.llm.words import WordBatch

# Sentinel hashes for the beginning-of-text and end-of-text tokens.
BEGIN = np.uint64(0x5BD1E995_0000_0001)
END = np.uint64(0xC6A4A793_0000_0002)

# Used when the counts are too sparse or too uniform to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def padded_tokens(words: WordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with `order - 1` `BEGIN` tokens and one `END`; return the token hashes and positions to predict."""
    starts = sizes_to_offsets(words.counts + order)
    tokens = np.full(starts[-1], BEGIN)
    tokens[concat_ranges(starts[:-1] + order - 1, words.counts)] = words.hashes()
    tokens[starts[1:] - 1] = END
    return tokens, concat_ranges(starts[:-1] + order - 1, words.counts + 1)


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        n - (n + 1) * base * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def lookup_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Return the discount to subtract from each count."""
    return np.take((0, *discounts), counts, mode="clip")


def interpolate(
    discounted_counts: np.ndarray,
    context_total: np.ndarray,
    discount_mass: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Return n-gram probabilities by interpolating discounted counts with lower-order probabilities.

    `context_total` and `discount_mass` are the sums of counts and discounts for each n-gram's context. An unseen
    context backs off entirely to the lower order.
    """
    is_unseen = context_total == 0
    return (discounted_counts + (discount_mass + is_unseen) * lower_order_probs) / (
        context_total + is_unseen * (1 + discounted_counts)
    )
