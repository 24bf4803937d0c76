"""Inverted index for a single shard, searched with block-max WAND (Ding and Suel, 2011).

A document is fully scored only if an upper bound on its score reaches the query's threshold, the k-th best score so
far. Full-document queries have hundreds of terms, so instead of advancing one cursor at a time, all cursors in a
query batch advance together, one block of documents at a time:

- A short posting list has roughly one posting per block at most, so the posting itself is the document's upper bound.
- A long posting list is bounded by its block maximum, which is available without reading the block.
- A document whose summed bounds reach the threshold is a pivot. Queries with no pivot in a block skip it. The rest
  read the block's long posting lists and update their thresholds before the next block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bourselake.llm.arrays import (
    find_sorted,
    group_indices,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

DOCS_PER_BLOCK = 64

# Round scores to this many decimals so that floating-point summation order cannot break ties between documents.
SCORE_DECIMALS = 6

# Cap on the total number of weights in the dense blocks, which store one weight per document for each long list.
_MAX_BLOCK_WEIGHTS = 4_000_000


@dataclass(frozen=True)
class QueryBatch:
    """A query batch. Query `q` has the next `sizes[q]` entries of `terms` and `idfs`, and minimum score `floors[q]`."""

    terms: np.ndarray
    idfs: np.ndarray
    sizes: np.ndarray
    floors: np.ndarray


def _document_order(
    terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Order documents by most frequent term, then by descending size, to cluster similar documents into blocks."""
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    top_terms = np.zeros(len(sizes), terms.dtype)
    max_positions = np.flatnonzero(
        weights == np.repeat(np.maximum.reduceat(weights, starts), sizes[non_empty])
    )
    top_terms[non_empty] = terms[max_positions[np.searchsorted(max_positions, starts)]]
    return np.lexsort((-sizes, top_terms))


class BlockMaxIndex:
    """Posting lists over documents that are reordered to keep the block maxima low."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
        """Build the index. Document `d` has the next `sizes[d]` entries of `terms` and `weights`."""
        self.documents = _document_order(terms, weights, sizes)
        self.n_blocks = -(-len(sizes) // DOCS_PER_BLOCK)
        order = np.argsort(terms)
        self.holders = np.repeat(np.argsort(self.documents), sizes)[order]
        self.weights = weights[order]
        self.starts, self.lengths = find_runs(terms[order])
        self.terms = terms[order[self.starts]]

        long_lists = np.flatnonzero(self.lengths > 2 * self.n_blocks)
        max_long_lists = _MAX_BLOCK_WEIGHTS // (self.n_blocks * DOCS_PER_BLOCK)
        long_lists = long_lists[np.argsort(-self.lengths[long_lists])[:max_long_lists]]
        self.long_numbers = np.full(len(self.terms), -1)
        self.long_numbers[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(self.starts[long_lists], self.lengths[long_lists])
        block_ids, offsets = np.divmod(self.holders[postings], DOCS_PER_BLOCK)
        self.blocks = np.zeros((self.n_blocks, len(long_lists), DOCS_PER_BLOCK))
        self.blocks[block_ids, group_indices(self.lengths[long_lists]), offsets] = (
            self.weights[postings]
        )
        self.block_maxima = self.blocks.max(axis=2)
        self.blocks_read = 0

    def _open_lists(self, queries: QueryBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's partial scores from short lists, by block and document, and its IDF per long list."""
        found, list_idx = find_sorted(self.terms, queries.terms)
        query_idx = group_indices(queries.sizes)[found]
        idfs = queries.idfs[found]
        long_idx = self.long_numbers[list_idx]
        is_long = long_idx >= 0
        long_idfs = np.zeros((len(queries.sizes), self.blocks.shape[1]))
        long_idfs[query_idx[is_long], long_idx[is_long]] = idfs[is_long]
        query_idx = query_idx[~is_long]
        idfs = idfs[~is_long]
        list_idx = list_idx[~is_long]
        starts = self.starts[list_idx]
        lengths = self.lengths[list_idx]
        partial_scores = np.zeros((len(queries.sizes), self.n_blocks * DOCS_PER_BLOCK))
        for run_start, run_length in zip(*find_runs(query_idx)):
            query_slice = slice(run_start, run_start + run_length)
            postings = concat_ranges(starts[query_slice], lengths[query_slice])
            scores = self.weights[postings] * np.repeat(
                idfs[query_slice], lengths[query_slice]
            )
            partial_scores[query_idx[run_start]] = np.bincount(
                self.holders[postings], scores, partial_scores.shape[1]
            )
        return (
            partial_scores.reshape(len(partial_scores), self.n_blocks, DOCS_PER_BLOCK),
            long_idfs,
        )

    def search(
        self, queries: QueryBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, document index and score for each query's top `k` hits in this shard, including ties."""
        partial_scores, long_idfs = self._open_lists(queries)
        upper_bounds = (
            partial_scores.max(axis=2)
            + long_idfs @ self.block_maxima.T
            + 10.0**-SCORE_DECIMALS
        )
        top_scores = np.repeat(queries.floors[:, None], k, axis=1)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block in range(self.n_blocks):
            active = np.flatnonzero(upper_bounds[:, block] >= top_scores[:, 0])
            self.blocks_read += len(active)
            exact_scores = (
                partial_scores[active, block] + long_idfs[active] @ self.blocks[block]
            )
            scores = np.where(exact_scores > 0, exact_scores.round(SCORE_DECIMALS), -1)
            rows, offsets = np.nonzero(scores >= top_scores[active, :1])
            if len(rows):
                hits.append(
                    (
                        active[rows],
                        self.documents[block * DOCS_PER_BLOCK + offsets],
                        scores[rows, offsets],
                    )
                )
                rows = rows[find_runs(rows)[0]]
                top_scores[active[rows]] = np.sort(
                    np.hstack([top_scores[active[rows]], scores[rows]])
                )[:, -k:]
        query_idx, doc_idx, hit_scores = map(np.concatenate, zip(*hits))
        in_top_k = hit_scores >= top_scores[query_idx, 0]
        return query_idx[in_top_k], doc_idx[in_top_k], hit_scores[in_top_k]
