"""Small NumPy helpers for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN
        + second.astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where groups of the given sizes begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group number, for groups of the given sizes laid end to end."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the stretches in which all columns stay the same."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each key's number among them, and their counts. The keys are sorted in place."""
    order = np.argsort(keys).astype(np.int32)
    keys.sort()
    begins = np.append(True, keys[1:] != keys[:-1])
    in_order = np.cumsum(begins, dtype=np.int32) - 1
    numbers = np.empty_like(order)
    numbers[order] = in_order
    return keys[begins], numbers, np.bincount(in_order).astype(np.int32)


def value_counts_per_group(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each group, how often each occurs, and how many each group has."""
    values = values.copy()
    offsets = sizes_to_offsets(sizes).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    starts, repeats = find_runs(values, group_indices(sizes))
    return values[starts], repeats, np.diff(np.searchsorted(starts, offsets))


def find_sorted(
    haystack: np.ndarray, needles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return which needles a sorted array holds, and where it holds those."""
    places = np.searchsorted(haystack, needles)
    found = places < len(haystack)
    found[found] = haystack[places[found]] == needles[found]
    return found, places[found]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut values into an Arrow column of lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
