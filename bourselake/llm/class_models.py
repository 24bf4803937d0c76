"""Kneser-Ney bigram models for non-toxic and toxic text, with shared backoff counts.

Independently trained models differ mostly by sampling noise: each sees different rare words, which masks the few
discriminative n-grams. Counts are therefore pooled across both classes, and a class deviates from an n-gram's pooled
count only when a likelihood-ratio test shows a class-specific rate. Rarer n-grams inherit their rates from the
backoff level: a bigram from its last word, and a word from its stem.

All counts are continuation counts, so a line or passage counts once no matter how many texts repeat it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bourselake.llm.arrays import (
    combine,
    find_sorted,
    group_indices,
    factorize,
    sizes_to_offsets,
)
from bourselake.llm.frames import chunks
from bourselake.llm.kneser_ney import (
    BEGIN,
    END,
    lookup_discounts,
    estimate_discounts,
    interpolate,
    padded_tokens,
)
from bourselake.llm.words import ALPHANUMERIC, WordBatch, sliding_reduce, to_utf8_bytes

STEM_BYTES = 5

# Minimum G statistic (p of about 0.001) and minimum ratio of toxic to non-toxic frequency for an n-gram to get
# class-specific rates. Smaller differences reflect the languages and topics of the classes, as does the absence of
# a word from toxic texts.
LEAST_EVIDENCE, LEAST_RATIO = 11.0, 5.0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, stem hashes, the positions to predict, and the number of such positions per text."""
    parts = []
    for chunk in chunks([pa.record_batch({"text": texts})]):
        lowered = [
            text if text.isascii() else text.decode(errors="replace").lower()
            for text in to_utf8_bytes(chunk["text"])
        ]
        words = WordBatch(pa.array(lowered, pa.large_binary()), ALPHANUMERIC)
        tokens, _ = padded_tokens(words, 3)
        words.ends = np.minimum(words.ends, words.starts + STEM_BYTES)
        parts.append((tokens, padded_tokens(words, 3)[0], words.counts + 1))
    tokens, stems, sizes = map(np.concatenate, zip(*parts))
    positions = np.flatnonzero(tokens != BEGIN).astype(np.int32)
    # Use the same boundary token for both ends of a text so that every context is in the vocabulary.
    stems[tokens == BEGIN] = END
    tokens[tokens == BEGIN] = END
    return tokens, stems, positions, sizes


def trigram_novelty(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's trigrams that are first occurrences within `texts`."""
    tokens, _, positions, sizes = _tokenize(texts)
    _, trigram_codes, counts = factorize(sliding_reduce(tokens, 3)[positions - 2])
    first_text_idx = np.full(len(counts), len(sizes), np.int32)
    np.minimum.at(first_text_idx, trigram_codes, group_indices(sizes).astype(np.int32))
    return np.bincount(first_text_idx, minlength=len(sizes)) / sizes


def _rows(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    unique_keys, inverse = np.unique(lookup_keys, return_inverse=True)
    found, positions = find_sorted(sorted_keys, unique_keys)
    rows = np.full(len(unique_keys), len(sorted_keys))
    rows[found] = positions
    return rows[inverse]


@dataclass(frozen=True)
class _NgramLevel:
    """Parameters of both models for one n-gram order.

    Discounted counts (`kept`) and context totals (`total`) have one row per class, while each context's backoff
    mass (`freed`) is shared. Each has a trailing zero for unseen keys.
    """

    keys: np.ndarray
    kept: np.ndarray
    total: np.ndarray
    freed: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        rates: np.ndarray,
        contexts: np.ndarray,
        n_contexts: int,
    ):
        discounts = estimate_discounts(
            [np.sum(counts == count) for count in (1, 2, 3, 4)]
        )
        ngram_discounts = lookup_discounts(counts, discounts)
        discounted = rates * (counts - ngram_discounts).astype(np.float32)
        backoff_mass = np.bincount(contexts, ngram_discounts, n_contexts + 1)
        totals = [
            backoff_mass + np.bincount(contexts, class_counts, n_contexts + 1)
            for class_counts in discounted
        ]
        return cls(
            keys,
            np.pad(discounted, ((0, 0), (0, 1))),
            np.array(totals, np.float32),
            backoff_mass.astype(np.float32),
        )

    def probabilities(
        self, rows: np.ndarray, contexts: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        return interpolate(
            self.kept.take(rows, axis=1),
            self.total.take(contexts, axis=1),
            self.freed[contexts],
            backoff_probs,
        )


class _NgramCounts(NamedTuple):
    """Distinct n-grams of one order, each with its continuation count, the toxic portion of it, and an example position.

    `suffixes` maps each higher-order n-gram to the index of its suffix at this order.
    """

    keys: np.ndarray
    counts: np.ndarray
    toxic: np.ndarray
    places: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(
        cls,
        key_fn: Callable[[np.ndarray], np.ndarray],
        positions: np.ndarray,
        toxic_weights: np.ndarray,
    ) -> _NgramCounts:
        keys, suffixes, counts = factorize(
            np.concatenate([key_fn(part) for part in np.array_split(positions, 8)])
        )
        example_positions = np.empty(len(keys), np.int32)
        toxic_counts = np.zeros(len(keys), np.float32)
        example_positions[suffixes] = positions
        np.add.at(toxic_counts, suffixes, toxic_weights.astype(np.float32))
        return cls(keys, counts, toxic_counts, example_positions, suffixes)

    def continued(self, key_fn: Callable[[np.ndarray], np.ndarray]) -> _NgramCounts:
        """Return continuation counts for the next lower order. Each n-gram adds 1, split by its class proportions."""
        return _NgramCounts.of(
            key_fn, self.places, self.toxic / self.counts.astype(np.float32)
        )


def _class_rates(ngrams: _NgramCounts, rates: np.ndarray) -> np.ndarray:
    """Return per-class rate multipliers, overwriting the inherited `rates` in place for discriminative n-grams."""
    counts, toxic = ngrams.counts, ngrams.toxic
    priors = np.array([[1 - toxic.sum() / counts.sum()], [toxic.sum() / counts.sum()]])
    tested = np.flatnonzero(counts > 1)
    observed = np.stack([counts[tested] - toxic[tested], toxic[tested]]).clip(1e-9)
    expected = priors * counts[tested]
    is_discriminative = (
        2 * (observed * np.log(observed / expected)).sum(axis=0) >= LEAST_EVIDENCE
    )
    is_discriminative &= (
        observed[1] / expected[1] >= LEAST_RATIO * observed[0] / expected[0]
    )
    # Smooth even discriminative n-grams toward the pooled count so that no single word dominates a long text.
    pseudocounts = 0.02 * expected + priors
    rates[:, tested[is_discriminative]] = (
        (observed + pseudocounts) / (expected + pseudocounts)
    )[:, is_discriminative]
    return rates


@dataclass(frozen=True)
class ClassModels:
    """The stem, unigram and bigram levels of both class models."""

    stems: _NgramLevel
    words: _NgramLevel
    pairs: _NgramLevel

    @classmethod
    def fit(cls, texts: pa.Array, is_toxic: np.ndarray) -> ClassModels:
        """Fit both models on `texts`. The `is_toxic` labels must include both classes."""
        tokens, token_stems, positions, sizes = _tokenize(texts)

        def make_key_fn(order: int) -> Callable[[np.ndarray], np.ndarray]:
            return lambda ends: reduce(
                combine, [tokens[ends - offset] for offset in reversed(range(order))]
            )

        bigrams = _NgramCounts.of(
            make_key_fn(3), positions, np.repeat(is_toxic, sizes)
        ).continued(make_key_fn(2))
        words = bigrams.continued(make_key_fn(1))
        stems = words.continued(token_stems.take)
        stem_rates = _class_rates(stems, np.ones((2, len(stems.keys)), np.float32))
        word_rates = _class_rates(words, stem_rates[:, stems.suffixes])
        bigram_rates = _class_rates(bigrams, word_rates[:, words.suffixes])
        context_rows = _rows(words.keys, tokens[bigrams.places - 1])
        return cls(
            _NgramLevel.of(
                stems.keys, stems.counts, stem_rates, np.zeros(len(stems.keys), int), 1
            ),
            _NgramLevel.of(
                words.keys, words.counts, word_rates, np.zeros(len(words.keys), int), 1
            ),
            _NgramLevel.of(
                bigrams.keys,
                bigrams.counts,
                bigram_rates,
                context_rows,
                len(words.keys),
            ),
        )

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's non-toxic (row 0) and toxic (row 1) log-likelihoods, and its token count."""
        tokens, stems, positions, sizes = _tokenize(texts)
        vocab, inverse = np.unique(tokens, return_inverse=True)
        vocab_stems = np.empty_like(vocab)
        vocab_stems[inverse] = stems
        word_rows = _rows(self.words.keys, vocab)
        stem_probs = self.stems.probabilities(
            _rows(self.stems.keys, vocab_stems), [0], 1 / (len(self.stems.keys) + 1)
        )
        # Divide each stem's probability by the average number of words per stem.
        word_probs = self.words.probabilities(
            word_rows, [0], stem_probs * (len(self.stems.keys) / len(self.words.keys))
        )
        bigram_rows = _rows(
            self.pairs.keys, combine(tokens[positions - 1], tokens[positions])
        )
        backoff_probs = word_probs.take(inverse[positions], axis=1)
        bigram_probs = self.pairs.probabilities(
            bigram_rows, word_rows[inverse[positions - 1]], backoff_probs
        )
        return (
            np.add.reduceat(
                np.log(bigram_probs),
                sizes_to_offsets(sizes)[:-1],
                axis=1,
                dtype=np.float64,
            ),
            sizes,
        )
