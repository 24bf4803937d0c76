"""MinHash signatures and sequential Bayesian pruning: the executor-side logic of near-deduplication.

The probability that two sets match on a MinHash value equals their Jaccard similarity. Given m matches among n
hashes and a uniform prior, the posterior of that similarity is Beta(m + 1, n - m + 1). Signatures are compared one
batch at a time, and a pair is pruned as soon as its posterior has almost no mass above the threshold (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count

import numpy as np

from bourselake.llm.arrays import combine, mix64, sizes_to_offsets, concat_ranges
from bourselake.llm.parity_sketches import ShingleSets

HASHES_PER_BATCH = 32

# Approximate hash budget, which caps the band width. Wider bands give fewer false positives but need more hashes.
_SIGNATURE_LENGTH = 300


def posterior_probabilities(n_hashes: int, threshold: Fraction) -> list[float]:
    """Return the posterior P(similarity >= threshold) for each match count from 0 to `n_hashes`.

    The upper tail of Beta(m + 1, n - m + 1) at t equals the CDF of Binomial(n + 1, t) at m.
    """
    trials = n_hashes + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return list(map(float, accumulate(pmf)))


@dataclass(frozen=True)
class LshScheme:
    """LSH banding parameters and the minimum cumulative matches a candidate pair needs after each batch."""

    threshold: Fraction
    n_bands: int
    band_width: int
    least_agreements: tuple[int, ...]

    @classmethod
    def design(cls, threshold: float, miss_probability: float) -> LshScheme:
        """Build a scheme whose false negative rate for pairs exactly at the threshold is at most `miss_probability`.

        Half of the error budget goes to banding, and the other half is split across the batches. A batch that prunes
        below a posterior mass of p misses such a pair with probability at most p / (1 - threshold).
        """
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the miss probability between 0 and 1."
            )

        def find_min_bands(band_width: int) -> int:
            return next(
                n_bands
                for n_bands in count(1)
                if (1 - threshold**band_width) ** n_bands <= miss_probability / 2
            )

        band_width = next(
            width
            for width in count(1)
            if (width + 1) * find_min_bands(width + 1) > _SIGNATURE_LENGTH
        )
        n_batches = math.ceil(
            band_width * find_min_bands(band_width) / HASHES_PER_BATCH
        )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        batch_error_budget = miss_probability / 2 / n_batches
        posteriors = (
            posterior_probabilities(batch * HASHES_PER_BATCH, exact_threshold)
            for batch in range(1, n_batches + 1)
        )
        min_matches = tuple(
            int(np.searchsorted(posterior, batch_error_budget * (1 - threshold)))
            for posterior in posteriors
        )
        return cls(exact_threshold, find_min_bands(band_width), band_width, min_matches)

    def sign(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of band keys and a row of signature bytes for each shingle set.

        Each hash is truncated to one byte. Distinct hashes then collide with probability 1/256, which can only
        retain extra candidates and never prunes a pair.
        """
        seeds = mix64(
            np.arange(HASHES_PER_BATCH * len(self.least_agreements), dtype=np.uint64)
        )
        is_nonempty = sets.sizes > 0
        hash_halves = (
            sets.shingles.astype(np.uint32),
            (sets.shingles >> 32).astype(np.uint32),
        )
        offsets = sizes_to_offsets(sets.sizes)[:-1][is_nonempty]
        permuted = np.empty_like(hash_halves[0])
        min_hashes = np.zeros((len(seeds), len(is_nonempty)), np.uint32)
        # Shingles are already hashed, so multiplying by an odd number is a good enough permutation.
        for index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[index, is_nonempty] = np.minimum.reduceat(
                np.multiply(hash_halves[index % 2], multiplier, out=permuted), offsets
            )
        hashes = combine(seeds[:, None], min_hashes)
        banded_hashes = hashes[: self.band_width * self.n_bands].reshape(
            self.band_width, self.n_bands, len(is_nonempty)
        )
        return (
            reduce(combine, banded_hashes).view(np.int64).T,
            hashes.astype(np.uint8).T,
        )

    def survivors(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass every batch against `probe`. Later batches skip those already pruned."""
        match_counts = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            count(0, HASHES_PER_BATCH), self.least_agreements
        ):
            if not len(candidates):
                break
            batch = signatures[:, start : start + HASHES_PER_BATCH]
            match_counts += np.count_nonzero(batch[candidates] == batch[probe], axis=1)
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return candidates


@dataclass(frozen=True)
class Tile:
    """Candidate sets compared within one task.

    Each set before index `border` is compared with the sets from `border` onwards, or with all later sets if `border`
    is None. Sets with the same value in `groups` are already connected and are not compared.
    """

    scheme: LshScheme
    signatures: np.ndarray
    groups: np.ndarray
    border: int | None

    def _open_pairs(self, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for probe in range(len(groups) - 1 if self.border is None else self.border):
            start = probe + 1 if self.border is None else self.border
            yield probe, start + np.flatnonzero(groups[start:] != groups[probe])

    def screen(self) -> np.ndarray:
        """Return a mask of the sets in at least one pair that passes signature-only pruning."""
        has_match = np.zeros(len(self.groups), bool)
        for probe, candidates in self._open_pairs(self.groups):
            pending = (
                candidates[~has_match[candidates]] if has_match[probe] else candidates
            )
            matches = self.scheme.survivors(self.signatures, probe, pending)
            has_match[matches] = True
            has_match[probe] |= len(matches) > 0
        return has_match

    def confirm(self, sets: ShingleSets) -> np.ndarray:
        """Return the group ids after merging every unpruned pair whose exact Jaccard similarity meets the threshold."""
        threshold = self.scheme.threshold
        groups = self.groups.copy()
        offsets = sizes_to_offsets(sets.sizes)
        unique_shingles, shingle_ids = np.unique(sets.shingles, return_inverse=True)
        last_probe = np.full(len(unique_shingles), -1, np.int32)
        for probe, candidates in self._open_pairs(groups):
            matches = self.scheme.survivors(self.signatures, probe, candidates)
            if len(matches):
                last_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
                sizes = sets.sizes[matches]
                in_probe = (
                    last_probe[shingle_ids[concat_ranges(offsets[matches], sizes)]]
                    == probe
                )
                overlap = np.add.reduceat(
                    in_probe, sizes_to_offsets(sizes)[:-1], dtype=np.int64
                )
                is_similar = overlap * threshold.denominator >= threshold.numerator * (
                    sets.sizes[probe] + sizes - overlap
                )
                groups[np.isin(groups, groups[matches[is_similar]])] = groups[probe]
        return groups
