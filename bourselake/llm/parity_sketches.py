"""Shingle sets and parity sketches used inside the tasks of the Jaccard join.

Each shingle of a set flips one bit of the set's sketch. Shared shingles cancel out, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. If that is at most `d`, then at most `d`
of the 64-bit parts of the sketches differ, and by the pigeonhole principle any `d + 1` parts include a matching one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from bourselake.llm.arrays import (
    combine,
    group_indices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    value_counts_per_group,
)
from bourselake.llm.words import LOWER_CASE, WordBatch, sliding_reduce

# Number of sketch parts per differing shingle that the size band allows. The extra parts let a text skip
# high-frequency parts that it shares with many other texts.
PARTS_PER_DIFFERENCE = 1.5


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into one array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's distinct `width`-word shingles; a shorter text yields one shingle if it has any words."""
        words = WordBatch(texts, LOWER_CASE)
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        offsets = sizes_to_offsets(padded_counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(padded_counts - width + 1, 0)
        shingles, _, sizes = value_counts_per_group(
            sliding_reduce(padded, width)[concat_ranges(offsets[:-1], counts)], counts
        )
        return cls(shingles, sizes)

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        offsets = sizes_to_offsets(self.sizes).tolist()
        return [self.shingles[start:end] for start, end in zip(offsets, offsets[1:])]

    def ids(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [xxhash.xxh3_128_digest(shingles) for shingles in self.each()]

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.shingles[concat_ranges(sizes_to_offsets(self.sizes)[indices], sizes)],
            sizes,
        )

    def sketches(self, n_parts: np.ndarray, xor_masks: np.ndarray) -> np.ndarray:
        """XOR each shingle's mask into the part selected by its hash, and return the concatenated sketches."""
        offsets = sizes_to_offsets(n_parts)
        part_indices = (self.shingles >> 32) * np.repeat(
            n_parts.astype(np.uint64), self.sizes
        ) >> 32
        parts = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(
            parts,
            np.repeat(offsets[:-1], self.sizes) + part_indices.view(np.int64),
            xor_masks,
        )
        return parts


@dataclass(frozen=True)
class BandSketches:
    """The join keys of one sketch per set and size band.

    Sketch `s` belongs to set `set_numbers[s]` and has the next `n_keys[s]` entries of `keys`. The sketch of any
    similar set in the band shares at least `must_share[s]` of them.
    """

    set_numbers: np.ndarray
    sketch_ids: np.ndarray
    keys: np.ndarray
    n_keys: np.ndarray
    must_share: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, threshold: Fraction) -> BandSketches:
        """Sketch each set in every band that can contain the smaller set of a match; bands group sizes by bit length.

        A part represents a long range of a sparse sketch and is stored as the XOR of the shingle hashes in that
        range. Equal ranges produce equal parts, and unrelated texts do not collide by chance.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        max_band = np.frexp(sets.sizes)[1]
        min_band = np.frexp(-(-sets.sizes * numerator // denominator))[1]
        n_bands = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        set_indices = group_indices(n_bands)
        bands = concat_ranges(min_band, n_bands)
        banded = sets.take(set_indices)

        band_max_diffs = ((1 << bands) - 1) * (denominator - numerator) // numerator
        max_diffs = np.minimum(
            banded.sizes * (denominator - numerator) // numerator, band_max_diffs
        )
        n_parts = (band_max_diffs * PARTS_PER_DIFFERENCE).astype(np.int64) + 1
        parts = banded.sketches(n_parts, banded.shingles)
        nonzero_indices = np.flatnonzero(parts)
        offsets = np.searchsorted(nonzero_indices, sizes_to_offsets(n_parts))
        n_nonzero = np.diff(offsets)

        # Empty parts are not join keys, because unrelated sets share them. A match can then be missed only if neither
        # set has more non-empty parts than may differ. Such sets also use prefix filtering: they are keyed on their
        # smallest shingles, one more than a similar set can lack, so the smallest shared shingle is a key of both.
        prefix_sizes = np.where(
            n_nonzero <= max_diffs,
            banded.sizes * (denominator - numerator) // denominator + 1,
            0,
        )
        prefix_hashes = mix64(
            banded.shingles[
                concat_ranges(sizes_to_offsets(banded.sizes)[:-1], prefix_sizes)
            ]
        )
        n_keys = n_nonzero + prefix_sizes
        keys = combine(
            np.repeat(bands, n_keys),
            np.insert(
                parts[nonzero_indices],
                np.repeat(offsets[1:], prefix_sizes),
                prefix_hashes,
            ),
        )
        digests = np.frombuffer(b"".join(sets.ids()), np.uint64)[::2]
        sketch_ids = combine(bands, digests[set_indices]).view(np.int64)
        return cls(
            set_indices, sketch_ids, keys, n_keys, np.maximum(n_nonzero - max_diffs, 1)
        )


def verify_candidates(
    sets: ShingleSets,
    threshold: Fraction,
    n_probes: int,
    first_candidate: int,
    groups: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and intersection size of each pair of similar sets in different `groups`.

    Each of the first `n_probes` sets is compared with later sets from `first_candidate` onwards: by size, then by
    Hamming distance, and only then by exact intersection. The caller may merge groups between yielded pairs.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes, shingle_arrays = sets.sizes, sets.each()
    n_parts = 8 + int(sizes.max()) * (denominator - numerator) // (
        denominator + numerator
    )
    sketches = sets.sketches(
        np.full(len(sizes), n_parts), np.uint64(1) << (sets.shingles & 63)
    ).reshape(-1, n_parts)
    for probe in range(min(n_probes, len(sizes) - 1)):
        start = max(probe + 1, first_candidate)
        max_diffs = (
            (sizes[start:] + sizes[probe])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        candidates = np.flatnonzero(
            (groups[start:] != groups[probe])
            & (abs(sizes[start:] - sizes[probe]) <= max_diffs)
        )
        distances = np.bitwise_count(
            sketches[start + candidates] ^ sketches[probe]
        ).sum(axis=1)
        for candidate in (
            start + candidates[distances <= max_diffs[candidates]]
        ).tolist():
            if groups[candidate] != groups[probe]:
                overlap = len(
                    np.intersect1d(
                        shingle_arrays[probe],
                        shingle_arrays[candidate],
                        assume_unique=True,
                    )
                )
                if overlap * denominator >= numerator * (
                    sizes[probe] + sizes[candidate] - overlap
                ):
                    yield probe, candidate, overlap
