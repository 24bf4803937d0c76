"""Tests for reversed search against brute-force BM25 scoring of every document for every item."""

from __future__ import annotations

import math
import pickle
import random
import re
from collections import Counter

import pytest

from bourselake.llm import item_index, queries, reversed_search
from bourselake.llm.reversed_search import Bm25Params, rank_documents
from bourselake.storage.scratch import job_steps
from tests.llm.corpora import (
    make_df,
    generate_words,
    connect_sample_database,
    to_sorted_tuples,
    with_clashing_columns,
)

ITEM_COLUMNS = ("item_id", "text")


def terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def expected_rankings(docs, items, k, k1=12, b=25):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            * query_freq
            for term, query_freq in query_terms.items()
            if term in term_freqs
        )

    rankings = []
    for item_id, text in items:
        query_terms = Counter(terms(text))
        hits = sorted(
            (-score(query_terms, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        rankings += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return to_sorted_tuples(rankings)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    docs = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(80), 300)))
        for doc_id in rng.sample(range(-50, 999), 300)
    ]
    docs += [
        (doc_id, "a Tied_text")
        for doc_id in (*range(2020, 2000, -1), None, 2001, -(2**63), 2**63 - 1)
    ]
    docs += [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "ÉTÉ été 😀x"),
        (4, "ÉTÉ été 😀x"),
        (5, "w9 " * 90_000 + "ending"),
    ]
    items = [
        (item_id, " ".join(generate_words(rng, rng.randint(1, 15), 300)))
        for item_id in range(20)
    ]
    items += [
        (20, None),
        (21, ""),
        (22, "absent"),
        (None, "TIED tied"),
        (23, "ÉtÉ-😀X"),
        (23, "ending"),
        items[0],
    ]
    return docs, items


def test_rankings_match_brute_force(spark, corpus):
    docs, items = corpus
    items = [*items, (30, "w1 " * 50_000 + "ending")]
    docs_df = with_clashing_columns(make_df(spark, docs, partitions=5)).selectExpr(
        "*", "0 AS item_id", "0 AS score", "0 AS rank"
    )
    result_df = rank_documents(
        docs_df, with_clashing_columns(make_df(spark, items, ITEM_COLUMNS)), k=5
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_sorted_tuples(result_df.collect()) == expected_rankings(docs, items, 5)


def test_rankings_are_independent_of_block_size_step_size_and_merge_groups(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(item_index, "_STEP_CELLS", 100)
    monkeypatch.setattr(reversed_search, "_MERGE_GROUPS", 2)
    docs, items = corpus
    result_df = rank_documents(
        make_df(spark, docs),
        make_df(spark, items, ITEM_COLUMNS),
        30,
        Bm25Params(20, 75),
        block_bytes=300,
    )
    assert to_sorted_tuples(result_df.collect()) == expected_rankings(
        docs, items, 30, k1=20, b=75
    )


def test_blocks_respect_size_limits_with_identical_items(spark, monkeypatch):
    monkeypatch.setattr(reversed_search, "BLOCK_ITEMS", 40)
    for text, max_items in (("ten bytes!", 11), (None, 40)):
        with job_steps(spark, "test") as steps:
            blocks = reversed_search._build_indexes(
                make_df(spark, [(1, text)] * 90, ITEM_COLUMNS), 100, steps
            )
            sizes = [len(block["item_ids"][0]) for block in blocks]
        assert sum(sizes) == 90 and max(sizes) <= max_items


def test_broadcast_index_does_not_require_package_on_executors(spark):
    with job_steps(spark, "test") as steps:
        (block,) = reversed_search._build_indexes(
            make_df(spark, [(1, "a")], ITEM_COLUMNS), 100, steps
        )
    assert b"bourselake" not in pickle.dumps(block)


def test_term_in_every_document_of_large_corpus_has_zero_weight(spark):
    docs = make_df(
        spark,
        [(doc_id, "common rare" if doc_id == 7 else "common") for doc_id in range(600)],
    )
    actual = rank_documents(
        docs, make_df(spark, [(1, "common"), (2, "common rare")], ITEM_COLUMNS)
    ).collect()
    assert [row[:3] for row in actual] == [(2, 1, 7)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_input_without_terms_returns_no_rows(spark, docs, items):
    assert (
        rank_documents(
            make_df(spark, docs), make_df(spark, items, ITEM_COLUMNS)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_sample_database(sample_dir)
        .sql(queries.statement("benchmark_rankings"))
        .fetchall()
    )
    assert to_sorted_tuples(
        queries.benchmark_rankings(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
