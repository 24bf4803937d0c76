"""Inverted index over search items and per-item top-k heaps, used within the tasks of the reverse search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bourselake.llm.arrays import (
    to_list_array,
    group_indices,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from bourselake.llm.words import ALPHANUMERIC, WordBatch

INDEX_SCHEMA = """item_ids array<bigint>, terms array<binary>, sizes array<bigint>, items array<bigint>,
                   repeats array<bigint>"""
HIT_SCHEMA = "item int, item_id bigint, doc_id bigint, score bigint"

# Documents are scored in batches with about this many score matrix cells and matched postings combined.
_STEP_CELLS = 500_000


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as one flat array, and the number of terms per text."""
    words = WordBatch(texts, ALPHANUMERIC)
    buffers = sizes_to_offsets(words.ends - words.starts).astype(
        np.int32
    ), words.data.translate(None, b" ")
    return (
        pa.Array.from_buffers(
            pa.binary(), len(words.starts), [None, *map(pa.py_buffer, buffers)]
        ),
        words.counts,
    )


def _count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct `(major, minor)` pairs and their counts. Values must fit in 32 bits."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class TermCounts(NamedTuple):
    """Sparse term frequencies for a batch of documents.

    Indexed term `terms[i]` occurs `counts[i]` times in document `docs[i]`. Document `d` has `lengths[d]` terms in total.
    """

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index from terms to items, with posting lists stored contiguously in term order.

    Term `terms[t]` has `sizes[t]` postings. Each posting is an item index (`items`) and a term frequency (`repeats`).
    """

    item_ids: pa.Array
    terms: pa.Array
    sizes: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array) -> ItemIndex:
        """Build an index from item ids and their texts."""
        terms, lengths = _tokenize(texts)
        encoded = terms.dictionary_encode()
        term_ids, items, term_freqs = _count_pairs(
            encoded.indices.to_numpy(), group_indices(lengths)
        )
        return cls(
            item_ids, encoded.dictionary, np.bincount(term_ids), items, term_freqs
        )

    def as_row(self) -> dict[str, pa.Array]:
        """Serialize the index to a single row matching `INDEX_SCHEMA`."""
        return {
            name: to_list_array(values, [len(values)])
            for name, values in vars(self).items()
        }

    @classmethod
    def from_row(cls, row: pa.Table) -> ItemIndex:
        """Deserialize an index from a row produced by `as_row`."""
        item_ids, terms, *postings = (
            column.combine_chunks().flatten() for column in row.columns
        )
        return cls(item_ids, terms, *(values.to_numpy() for values in postings))

    def count(self, texts: pa.Array) -> TermCounts:
        """Count occurrences of the indexed terms in each text. Terms are compared byte for byte, not by hash."""
        terms, lengths = _tokenize(texts)
        term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        is_indexed = term_ids >= 0
        return TermCounts(
            *_count_pairs(group_indices(lengths)[is_indexed], term_ids[is_indexed]),
            lengths,
        )

    def scores(
        self, term_counts: TermCounts, weights: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Score documents against items by summing each matched term's weight times its frequency in the item.

        For each batch, yields the index of its first document and a documents-by-items score matrix.
        """
        n_items = len(self.item_ids)
        starts = sizes_to_offsets(self.sizes)[term_counts.terms]
        sizes = self.sizes[term_counts.terms]
        bounds = np.searchsorted(
            term_counts.docs, np.arange(len(term_counts.lengths) + 1)
        )
        cumulative_cells = sizes_to_offsets(sizes)[bounds[1:]] + n_items * np.arange(
            len(term_counts.lengths)
        )
        for first_doc, n_docs in zip(*find_runs(cumulative_cells // _STEP_CELLS)):
            batch = slice(bounds[first_doc], bounds[first_doc + n_docs])
            postings = concat_ranges(starts[batch], sizes[batch])
            scores = np.zeros(n_docs * n_items, np.int64)
            cell_indices = (
                np.repeat((term_counts.docs[batch] - first_doc) * n_items, sizes[batch])
                + self.items[postings]
            )
            np.add.at(
                scores,
                cell_indices,
                np.repeat(weights[batch], sizes[batch]) * self.repeats[postings],
            )
            yield first_doc, scores.reshape(n_docs, n_items)


class TopKHeaps:
    """One min-heap per item, tracking its `k` highest-scoring documents."""

    def __init__(self, item_ids: pa.Array, k: int):
        self._item_ids, self._k = item_ids.to_pylist(), k
        self._heaps: list[list[tuple]] = [[] for _ in self._item_ids]
        self._entry_scores = np.ones(len(item_ids), np.int64)

    def offer(self, doc_ids: list[int | None], scores: np.ndarray) -> None:
        """Update the heaps from a score matrix, looping only over positive scores that meet their item's cutoff."""
        docs, items = np.nonzero(scores >= self._entry_scores)
        for doc, item, score in zip(
            docs.tolist(), items.tolist(), scores[docs, items].tolist()
        ):
            heap, doc_id = self._heaps[item], doc_ids[doc]
            push = heapq.heappush if len(heap) < self._k else heapq.heappushpop
            push(heap, (score, doc_id is not None, -(doc_id or 0)))
            if len(heap) == self._k:
                self._entry_scores[item] = heap[0][0]

    def hits(self) -> list[dict]:
        """Return the heap entries as rows matching `HIT_SCHEMA`."""
        return [
            {
                "item": item,
                "item_id": item_id,
                "doc_id": -negated_id if has_id else None,
                "score": score,
            }
            for item, (item_id, heap) in enumerate(zip(self._item_ids, self._heaps))
            for score, has_id, negated_id in heap
        ]
