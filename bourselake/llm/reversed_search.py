"""BM25 ranking of a whole corpus against a set of query items, without indexing or shuffling the corpus.

The items are indexed instead, in blocks of bounded size that are broadcast one at a time. The first pass over the
documents computes corpus statistics for the block's terms. The second streams each document's term counts through the
index and keeps a top-k heap per item and task. Only the heaps are shuffled, and they are merged in two stages.

Use this when there are far fewer items than documents, such as when searching a training corpus for benchmark items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.frames import arrow_schema, chunks, open_corpus_steps
from bourselake.llm.item_index import (
    HIT_SCHEMA,
    INDEX_SCHEMA,
    TopKHeaps,
    ItemIndex,
    TermCounts,
)
from bourselake.llm.memory import limit_arrow_batch_size, iter_with_memory_release
from bourselake.operators.ranking import top_n_per_group
from bourselake.storage.scratch import StepMaterializer

# Maximum items and text bytes per block (one item may overflow the byte limit). These bound broadcast and heap sizes.
BLOCK_ITEMS, BLOCK_BYTES = 10_000, 4 << 20

# Per-task heaps are first merged in this many groups, so no single task has to merge the heaps of the whole cluster.
_MERGE_GROUPS = 1024
_RANKING_ORDER = "score DESC, doc_id NULLS LAST"


class Bm25Params(NamedTuple):
    """Fixed-point BM25 parameters, so sums are exact in any order: `k1` is in tenths and `b` in hundredths."""

    k1: int = 12
    b: int = 25


class _CorpusStats(NamedTuple):
    """The number of documents with at least one term, the total term count, and the IDF weight of each indexed term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def gains(self, term_counts: TermCounts, params: Bm25Params) -> np.ndarray:
        """Return each matched term's contribution to the score of an item that contains it once."""
        # The product can overflow 64 bits on a large corpus, though the quotient does not.
        relative_lengths = [
            params.b * length * self.n_docs // max(self.n_terms, 1)
            for length in term_counts.lengths.tolist()
        ]
        length_norms = 100 - params.b + np.array(relative_lengths, np.int64)
        saturated_tf = (
            10**9
            * term_counts.counts
            // (1000 * term_counts.counts + params.k1 * length_norms[term_counts.docs])
        )
        return self.weights[term_counts.terms] * saturated_tf


def _build_indexes(
    items: DataFrame, block_bytes: int, steps: StepMaterializer
) -> Iterator[pa.Table]:
    """Index the items in blocks on the executors, then collect the indexes one at a time as single-row tables."""
    schema = arrow_schema(INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, block_bytes):
            for offset in range(0, len(chunk), BLOCK_ITEMS):
                yield pa.RecordBatch.from_pydict(
                    ItemIndex.of(*chunk.slice(offset, BLOCK_ITEMS)).as_row(), schema
                )

    items = items.select(F.col("item_id").cast("bigint"), "text")
    n_items, n_bytes = items.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    repartitioned = items.repartition(
        max(n_items // BLOCK_ITEMS, n_bytes // block_bytes) + 1
    )
    blocks = steps.table(
        repartitioned.mapInArrow(index_partition, INDEX_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    for (block_id,) in blocks.select("block").collect():
        yield blocks.where(F.col("block") == block_id).drop("block").toArrow()


def _compute_corpus_stats(docs: DataFrame, shared: Broadcast[pa.Table]) -> _CorpusStats:
    """Compute corpus statistics. Each task keeps a document frequency per indexed term, plus two corpus totals."""
    n_counters = len(ItemIndex.from_row(shared.value).terms) + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.from_row(shared.value)
        counters = np.zeros(n_counters, np.int64)
        for chunk in chunks(batches):
            term_counts = index.count(chunk["text"])
            counters += np.bincount(term_counts.terms, minlength=n_counters)
            counters[-2:] += (
                np.count_nonzero(term_counts.lengths),
                term_counts.lengths.sum(),
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "total": counters[counters > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        lambda batches: iter_with_memory_release(count_partition(batches)),
        "counter bigint, total bigint",
    )
    counter_ids, sums = partial_counts.groupBy("counter").sum("total").toArrow().columns
    totals = np.zeros(n_counters, np.int64)
    totals[counter_ids.to_numpy()] = sums.to_numpy()
    *doc_freqs, n_docs, n_terms = totals.tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return _CorpusStats(n_docs, n_terms, np.array(weights, np.int64))


def _top_k_per_partition(
    docs: DataFrame, shared: Broadcast[pa.Table], k: int, params: Bm25Params
) -> DataFrame:
    stats = _compute_corpus_stats(docs, shared)
    schema = arrow_schema(HIT_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.from_row(shared.value)
        heaps = TopKHeaps(index.item_ids, k)
        for chunk in chunks(batches):
            term_counts = index.count(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            for offset, scores in index.scores(
                term_counts, stats.gains(term_counts, params)
            ):
                heaps.offer(doc_ids[offset : offset + len(scores)], scores)
        yield pa.RecordBatch.from_pylist(heaps.hits(), schema)

    return docs.mapInArrow(
        lambda batches: iter_with_memory_release(search_partition(batches)), HIT_SCHEMA
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    grouped = hits.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    partial_top_k = top_n_per_group(
        grouped, ["item", "merge_group"], _RANKING_ORDER, k, "rank"
    ).drop("rank")
    return top_n_per_group(partial_top_k, ["item"], _RANKING_ORDER, k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    params: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` documents for each row of `items(item_id, text)` as `item_id`, `rank`, `doc_id` and `score`.

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N
    documents with at least one term and L terms in total, a term with document frequency df has the weight
    floor(1000 ln((2N+2) / (2df+1))). With term frequency tf in a document of n terms, it contributes its weight times
    10^9 tf div (1000 tf + k1 m), where m = 100 - b + b n N div L. The score is the sum of these contributions over the
    item's terms, including repeats.

    Only positive scores are ranked, so null or empty text matches nothing, and the result is empty if either input is.
    Ties are broken by ascending `doc_id`, nulls last. Rows are not deduplicated: a duplicate document is counted and
    ranked twice, and a duplicate item's ranking is returned twice. Other columns and `block_bytes` do not affect the
    result.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for.")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    limit_arrow_batch_size(spark)
    rankings = [
        _merge_top_k(spark.createDataFrame(arrow_schema(HIT_SCHEMA).empty_table()), k)
    ]
    with open_corpus_steps(docs, "ranking") as steps:
        for index in _build_indexes(items, block_bytes, steps):
            broadcast_index = spark.sparkContext.broadcast(index)
            try:
                rankings.append(
                    steps.table(
                        _merge_top_k(
                            _top_k_per_partition(docs, broadcast_index, k, params), k
                        )
                    )
                )
            finally:
                broadcast_index.destroy()
        return steps.result(reduce(DataFrame.union, rankings))
