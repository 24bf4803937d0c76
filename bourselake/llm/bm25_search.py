"""Exact BM25 top-k search of many queries against a whole corpus.

Document frequencies and the mean document length are computed globally, so scores are comparable across shards and
per-shard top hits can be merged exactly. Each task indexes the documents it reads, one bounded shard at a time. The
weighted queries are written to the shared folder, and every shard streams them in batches, so neither side is
broadcast or replicated through a shuffle.

A 1/16 sample of the corpus is searched first. Its k-th best scores become the initial thresholds for the remaining
shards, which can then prune from their first block and emit only hits that could still reach the top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.llm.arrays import (
    group_indices,
    concat_ranges,
    find_runs,
    value_counts_per_group,
)
from bourselake.llm.block_max_index import BlockMaxIndex, QueryBatch
from bourselake.llm.frames import chunks, map_chunks, open_corpus_steps
from bourselake.llm.shared_files import resolve_filesystem
from bourselake.llm.words import ALPHANUMERIC, WordBatch

# A shard is flushed once it reaches this size, measured in postings plus a fixed overhead per document.
SHARD_WEIGHT = 1_600_000
_DOCUMENT_OVERHEAD = 60

_QUERY_BATCH_SIZE = 256
_FIRST_PART_SIZE = 16


@dataclass(frozen=True)
class _SearchContext:
    """Search parameters and corpus statistics passed to each task."""

    k: int
    k1: float
    b: float
    mean_length: float
    shard_weight: int

    def shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, BlockMaxIndex]]:
        """Index a task's documents, yielding the document IDs and index of each shard."""
        doc_ids, posting_chunks, shard_size = [], [], 0

        def flush_shard() -> tuple[pa.Array, BlockMaxIndex]:
            shard_doc_ids = pa.concat_arrays(doc_ids)
            postings = list(map(np.concatenate, zip(*posting_chunks)))
            del doc_ids[:], posting_chunks[:]
            return shard_doc_ids, BlockMaxIndex(*postings)

        for chunk in chunks(batches):
            words = WordBatch(chunk["text"], ALPHANUMERIC)
            terms, tf, sizes = value_counts_per_group(
                words.hashes().view(np.int64), words.counts
            )
            length_norm = self.k1 * (
                1 - self.b + self.b * words.counts / self.mean_length
            )
            doc_ids.append(pa.array(chunk["doc_id"].to_pylist(), pa.int64()))
            posting_chunks.append(
                (
                    terms,
                    tf * (self.k1 + 1) / (tf + np.repeat(length_norm, sizes)),
                    sizes,
                )
            )
            shard_size += len(terms) + _DOCUMENT_OVERHEAD * len(chunk)
            if shard_size >= self.shard_weight:
                yield flush_shard()
                shard_size = 0
        if posting_chunks:
            yield flush_shard()

    def hits(self, docs: DataFrame, query_folder: str) -> DataFrame:
        """Return each shard's top-k hits for the queries stored in `query_folder`."""

        def search_partition(batches):
            for doc_ids, index in self.shards(batches):
                id_ranks = pc.rank(doc_ids).to_numpy()
                for query_ids, queries in _read_query_batches(query_folder):
                    query_idx, doc_idx, scores = index.search(queries, self.k)
                    order = np.lexsort((id_ranks[doc_idx], -scores, query_idx))
                    top_k = order[
                        concat_ranges(0, find_runs(query_idx[order])[1]) < self.k
                    ]
                    columns = [
                        query_ids.take(query_idx[top_k]),
                        doc_ids.take(doc_idx[top_k]),
                        scores[top_k],
                    ]
                    yield pa.record_batch(columns, ["query_id", "doc_id", "score"])
                del index

        return docs.mapInArrow(
            search_partition, "query_id bigint, doc_id bigint, score double"
        )


def _read_query_batches(folder: str) -> Iterator[tuple[pa.Array, QueryBatch]]:
    fs, path = resolve_filesystem(folder)
    for file_info in fs.get_file_info(FileSelector(path)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(
                file_info.path, filesystem=fs, buffer_size=1 << 20
            ) as parquet_file:
                for batch in parquet_file.iter_batches(
                    _QUERY_BATCH_SIZE, use_threads=False
                ):
                    terms, idfs = (
                        column.to_numpy()
                        for column in batch["terms"].flatten().flatten()
                    )
                    sizes = batch["terms"].value_lengths().to_numpy()
                    yield batch["query_id"], QueryBatch(
                        terms, idfs, sizes, batch["floor"].to_numpy()
                    )


def _build_vocabulary(docs: DataFrame) -> DataFrame:
    """Return the document frequency and total occurrence count of each `term`."""

    def count_terms(chunk: pa.RecordBatch) -> dict:
        words = WordBatch(chunk["text"], ALPHANUMERIC)
        hashes = words.hashes()
        terms, n_docs = np.unique(
            value_counts_per_group(hashes, words.counts)[0], return_counts=True
        )
        return {
            "term": terms.view(np.int64),
            "n_docs": n_docs,
            "n_words": np.unique(hashes, return_counts=True)[1],
        }

    counts = map_chunks(
        docs.select("text"), count_terms, "term bigint, n_docs bigint, n_words bigint"
    )
    return (
        counts.groupBy("term")
        .sum("n_docs", "n_words")
        .toDF("term", "n_docs", "n_words")
    )


def _weight_query_terms(
    queries: DataFrame, vocabulary: DataFrame, n_docs: int
) -> DataFrame:
    """Return each query's `terms` that occur in the corpus, with their IDF."""

    def extract_distinct_terms(chunk: pa.RecordBatch) -> dict:
        words = WordBatch(chunk["text"], ALPHANUMERIC)
        terms, _, sizes = value_counts_per_group(words.hashes(), words.counts)
        return {
            "query_id": chunk["query_id"].take(group_indices(sizes)),
            "term": terms.view(np.int64),
        }

    queries = queries.selectExpr("cast(query_id AS bigint) AS query_id", "text")
    idf = F.log1p((n_docs - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))
    return (
        map_chunks(queries, extract_distinct_terms, "query_id bigint, term bigint")
        .join(vocabulary, "term")
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("term", idf.alias("idf")))).alias(
                "terms"
            )
        )
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    ).where(f"rank <= {k}")


def search_top_k(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_weight: int = SHARD_WEIGHT,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `doc_id` and `score` of the top `k` documents for each query.

    Queries have `query_id` and `text` columns and are treated as sets of tokens: runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A term's IDF is ln(1 + (N - df + 0.5) / (df + 0.5)). Scores are
    rounded to six decimals, and ties are broken by ascending `doc_id`, nulls last.

    A hit must share at least one token with its query, so null or empty texts never match. Every row of `docs` is a
    document, including duplicates. Rows with the same `query_id`, including null, are merged into one query.
    """
    if k < 1:
        raise ValueError("At least one hit must be asked for.")
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text")
    with open_corpus_steps(docs, "search") as steps:
        vocabulary = steps.table(_build_vocabulary(docs))
        n_docs = docs.count()
        n_postings, n_words = (
            total or 0
            for total in vocabulary.groupBy().sum("n_docs", "n_words").first()
        )
        context = _SearchContext(
            k, k1, b, n_words / n_docs if n_words else 1.0, shard_weight
        )
        weighted = steps.table(
            _weight_query_terms(queries, vocabulary, n_docs).withColumn(
                "floor", F.lit(0.0)
            ),
            "queries",
        )

        in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(_FIRST_PART_SIZE)) == 0
        n_partitions = max(
            n_postings // _FIRST_PART_SIZE // shard_weight + 1,
            spark.sparkContext.defaultParallelism,
        )
        sample_hits = context.hits(
            docs.where(in_sample).repartition(n_partitions), f"{steps.folder}/queries"
        )
        sample_hits = steps.table(_best(sample_hits, k))
        thresholds = sample_hits.where(f"rank = {k}").selectExpr(
            "query_id AS reached_by", "score"
        )
        with_thresholds = weighted.join(
            thresholds, F.expr("query_id <=> reached_by"), "left"
        )
        steps.table(
            with_thresholds.selectExpr(
                "query_id", "terms", "coalesce(score, floor) AS floor"
            ),
            "raised",
        )

        remaining_hits = context.hits(docs.where(~in_sample), f"{steps.folder}/raised")
        return steps.result(
            _best(remaining_hits.unionByName(sample_hits.drop("rank")), k)
        )
