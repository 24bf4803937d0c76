"""Tests for BM25 search, validated against exhaustive scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from bourselake.llm import queries
from bourselake.llm.block_max_index import BlockMaxIndex, QueryBatch
from bourselake.llm.bm25_search import search_top_k
from tests.llm.corpora import (
    make_df,
    generate_words,
    to_sorted_tuples,
    with_clashing_columns,
)


def count_terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def exhaustive_search(docs, query_rows, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(terms.total() for _, terms in docs) / len(docs)
    length_norms = [
        1.2 * (0.25 + 0.75 * terms.total() / mean_length) for _, terms in docs
    ]
    for query_id, text in query_rows:
        query_terms = count_terms(text).keys()
        scores = [
            (
                round(
                    sum(
                        idf[term] * 2.2 / (1 + norm / terms[term])
                        for term in query_terms & terms.keys()
                    ),
                    6,
                ),
                doc_id,
            )
            for (doc_id, terms), norm in zip(docs, length_norms)
        ]
        top_hits = sorted(
            scores, key=lambda hit: (-hit[0], math.inf if hit[1] is None else hit[1])
        )[:k]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
            if score
        )


@pytest.mark.parametrize("k, shard_weight", [(1, 10**6), (10, 2000)])
def test_top_k_matches_exhaustive_search(spark, k, shard_weight):
    rng = random.Random(4)
    texts = [
        " ".join(generate_words(rng, int(400 ** rng.random()))) for _ in range(900)
    ]
    texts += [texts[0]] * 450 + [
        None,
        "",
        "...",
        "Rare, ÉTÉ!",
        " ".join(generate_words(rng, 500_000)),
    ]
    docs = [
        *zip(rng.sample(range(5000), len(texts)), texts),
        (None, "rare ÉtÉ"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    query_rows = [
        *enumerate(texts[:40] + texts[-5:] + ["w1", "twice", "nowhere"]),
        (None, "w2 w77"),
    ]
    query_df = with_clashing_columns(
        make_df(spark, query_rows + query_rows[:3], ("query_id", "text"))
    )
    actual = search_top_k(
        with_clashing_columns(make_df(spark, docs)),
        query_df,
        k,
        shard_weight=shard_weight,
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        exhaustive_search(docs, query_rows, k)
    )


def test_skips_blocks_with_max_score_below_threshold():
    weights = np.linspace(2, 1, 6400)
    weights[5000] = 3
    index = BlockMaxIndex(np.full(6400, 7), weights, np.ones(6400, int))
    _, documents, scores = index.search(
        QueryBatch(np.array([7]), np.ones(1), np.ones(1, int), np.zeros(1)), k=2
    )
    assert (documents.tolist(), scores.tolist(), index.blocks_read, index.n_blocks) == (
        [0, 5000],
        [2, 3],
        2,
        100,
    )


def test_shard_of_empty_documents_returns_no_hits():
    index = BlockMaxIndex(np.empty(0, np.int64), np.empty(0), np.zeros(3, int))
    assert (
        index.search(
            QueryBatch(np.array([7]), np.ones(1), np.ones(1, int), np.zeros(1)), k=2
        )[1].tolist()
        == []
    )


def test_empty_input_returns_no_hits(spark):
    assert (
        search_top_k(
            make_df(spark, []), make_df(spark, [(1, "a")], ("query_id", "text"))
        ).collect()
        == []
    )
    assert (
        search_top_k(
            make_df(spark, [(1, "a")]), make_df(spark, [], ("query_id", "text"))
        ).collect()
        == []
    )


def test_full_recall_on_sample_data(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = exhaustive_search(
        docs, [row for row in docs if row.doc_id % 50 == 0], 10
    )
    assert to_sorted_tuples(
        queries.bm25_top_documents(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
