"""Find word pairs at edit distance 1 within sorted lists. This is the per-task step of spelling grouping.

Each probe word is compared with the later words in its list using the Levenshtein matrix, one row per letter of the
candidate. Only the three cells around the diagonal can be 0 or 1, so a row stores just that band. Adjacent sorted words
reuse the rows of their common prefix. Once a row has no cell below 2, all candidates with that prefix are pruned.

The scan is vectorized: each array operation advances every probe by one row or skips a range of candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from bourselake.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

# A row holds the edit distances from a candidate prefix of length d to the probe prefixes of length d - 1, d and d + 1.
_EMPTY_PREFIX = (2, 0, 1)


def _next_rows(
    rows: np.ndarray, letters: np.ndarray, around: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the rows for prefixes extended by `letters`, given the probe letters before, at and after that position."""
    left = np.minimum(rows[0] + (letters != around[0]), rows[1] + 1)
    diagonal = np.minimum(
        rows[1] + (letters != around[1]), np.minimum(rows[2], left) + 1
    )
    return np.array(
        [left, diagonal, np.minimum(rows[2] + (letters != around[2]), diagonal + 1)]
    )


class SortedWordLists:
    """Sorted lists of distinct words, concatenated into flat arrays.

    Word `w` occupies a slot at `starts[w]`, with one padding cell before its letters and three after. `shared[w]` is
    the length of its longest common prefix with the previous word. `skips[starts[w] + d]` is the index of the next
    word that differs in the first `d + 1` letters.
    """

    def __init__(self, words: Sequence[str], list_sizes: np.ndarray):
        self.lengths = np.array(list(map(len, words)), np.int64)
        self.starts = sizes_to_offsets(self.lengths + 4)
        self.list_ends = np.repeat(np.cumsum(list_sizes), list_sizes)
        self.letters = np.full(self.starts[-1], -1, np.int32)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        self.letters[concat_ranges(self.starts[:-1] + 1, self.lengths)] = code_points
        self.shared = np.zeros(len(words) + 1, np.int64)
        self.skips = np.repeat(np.arange(len(words)) + 1, self.lengths + 4)
        # At each depth, keep the words whose prefix still matches the next word. Each run forms one skip range.
        matching, depth = self._followed(), 0
        while len(matching):
            chars, successor_chars = (
                self.letters[self.starts[idx] + depth + 1]
                for idx in (matching, matching + 1)
            )
            matching = matching[(chars == successor_chars) & (chars >= 0)]
            run_starts, run_lengths = find_runs(matching - np.arange(len(matching)))
            self.skips[self.starts[matching] + depth] = np.repeat(
                matching[run_starts] + run_lengths + 1, run_lengths
            )
            self.shared[matching + 1] = depth = depth + 1

    def _followed(self) -> np.ndarray:
        return np.flatnonzero(np.arange(len(self.lengths)) + 1 < self.list_ends)

    def one_edit_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (earlier, later) indices of words in the same list one insertion, deletion or substitution apart."""
        # Each probe stores its row for depth d at offset d of its slot.
        rows = np.repeat(
            np.array(_EMPTY_PREFIX, np.int8)[:, None], len(self.letters), axis=1
        )
        probes = self._followed()
        candidates = probes + 1
        depths = np.zeros_like(probes)
        pairs = [np.empty((2, 0), np.int64)]
        while len(probes):
            probe_pos, candidate_pos = (
                self.starts[probes] + depths,
                self.starts[candidates] + depths,
            )
            current_rows = rows.take(probe_pos, axis=1)
            last_cell = self.lengths[probes] - depths + 1
            at_word_end = depths == self.lengths[candidates]
            finished = np.flatnonzero(at_word_end & (last_cell <= 2))
            matches = finished[current_rows[last_cell[finished], finished] == 1]
            pairs.append(np.array([probes[matches], candidates[matches]]))

            new_rows = _next_rows(
                current_rows,
                self.letters[candidate_pos + 1],
                [self.letters[probe_pos + i] for i in range(3)],
            )
            rows[:, probe_pos + 1] = new_rows
            can_extend = ~at_word_end & (last_cell > 0) & (new_rows.min(axis=0) <= 1)
            candidates = np.where(can_extend, candidates, self.skips[candidate_pos])
            depths = np.where(can_extend, depths + 1, self.shared[candidates])
            active = np.flatnonzero(candidates < self.list_ends[probes])
            probes = probes[active]
            candidates = candidates[active]
            depths = depths[active]
        return tuple(np.concatenate(pairs, axis=1))
