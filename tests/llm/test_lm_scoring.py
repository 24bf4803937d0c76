"""Tests for the Kneser-Ney model, validated against a textbook reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bourselake.llm import lm_scoring, queries
from bourselake.llm.hash_arrays import ShardedCountTable
from bourselake.llm.kneser_ney import FALLBACK_DISCOUNTS, estimate_discounts
from bourselake.llm.lm_scoring import score_texts
from bourselake.llm.ngram_model import train_ngram_model
from tests.llm.corpora import (
    make_df,
    keeps_clashes,
    generate_words,
    connect_sample_database,
    with_clashing_columns,
    split_words,
)


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = (
                0,
                *estimate_discounts(
                    [Counter(counts.values())[count] for count in (1, 2, 3, 4)]
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(freqs.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)] for n in freqs.values()
                ),
            )
            for context, freqs in self.followers.items()
        }

    def grams(self, text):
        tokens = ["begin"] * (self.order - 1) + split_words(text, lower=True) + ["end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def make_corpus(seed, size):
    rng = random.Random(seed)
    texts = [" ".join(generate_words(rng, rng.randrange(90), 900)) for _ in range(size)]
    return texts + [None, "", "W1 w1\tÉ", "a " * 5000] * 2


def test_estimates_discounts_from_count_of_counts():
    assert estimate_discounts([200, 100, 60, 45]) == pytest.approx((0.5, 1.1, 1.5))
    assert (
        estimate_discounts([9, 0, 1, 1])
        == estimate_discounts([9, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(make_corpus(1, 50), 3)
    for context in [
        ("begin", "begin"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"new", b"new"),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.followers[()], b"new"]
        ) == pytest.approx(1)


def test_lookup_distinguishes_keys_with_same_sort_prefix(tmp_path):
    table = ShardedCountTable(
        f"file:{tmp_path}/a table", shard_bits=1, tail_bits=16, width=2
    )
    table.write(
        0,
        np.array([5, 6, 7, 2**40], np.uint64),
        np.array([[1, 2], [3, 2**40], [1, 2], [9, 9]]),
    )
    table.write(1, np.empty(0, np.uint64), np.empty((0, 2), np.int64))
    actual = table.look_up(np.array([4, 6, 7, 8, 2**40, 2**41, 2**63], np.uint64))
    assert actual.tolist() == [
        [0, 0],
        [3, 2**40],
        [1, 2],
        [0, 0],
        [9, 9],
        [0, 0],
        [0, 0],
    ]


@pytest.mark.parametrize(
    "order, shard_text_bytes, pass_bytes",
    [(2, 10**6, 10**9), (3, 3000, 1), (4, 10**6, 10**9)],
)
def test_scores_match_reference_model(spark, order, shard_text_bytes, pass_bytes):
    train_texts = make_corpus(1, 150)
    texts = train_texts[:20] + make_corpus(2, 30) + ["never seen"]
    reference = ReferenceNgramModel(train_texts, order)
    model = train_ngram_model(
        make_df(spark, [(None, text) for text in train_texts]), order, shard_text_bytes
    )
    assert model.slice_bits == (shard_text_bytes < 10**6)
    docs_df = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts])
    ).selectExpr("*", "'old' AS score")
    rows = score_texts(docs_df, model, pass_bytes).collect()
    assert len(rows) == len(texts) and all(map(keeps_clashes, rows))
    for row in rows:
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(
            10 ** (-row.score / (len(split_words(row.text)) + 1))
        )


def test_scoring_pass_maps_only_ngram_shards_for_its_slices(spark):
    texts = make_corpus(1, 150)
    model = train_ngram_model(
        make_df(spark, list(enumerate(texts))), shard_text_bytes=3000
    )
    lm_scoring._partial_sums(model, range(1, 2), pa.record_batch({"text": texts}))
    for name in ("grams_2", "contexts_2", "grams_3", "contexts_3"):
        assert set(model.tables[name]._mapped) == set(range(8, 16))


def test_aggregates_counts_across_chunks_and_reducer_batches(spark, tiny_portions):
    texts = make_corpus(3, 30)
    docs_df = make_df(spark, list(enumerate(texts)))
    reference = ReferenceNgramModel(texts, 3)
    for row in score_texts(docs_df, train_ngram_model(docs_df)).collect():
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-9)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_ngram_model(make_df(spark, []))
    (row,) = score_texts(make_df(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.score) == (3, 0, 0, 0)
    assert score_texts(make_df(spark, []), model).collect() == []


def test_sample_scores_match_reference_sql_and_beat_unigram_baseline(
    spark, odd_corpus_dir
):
    expected = sorted(
        connect_sample_database(odd_corpus_dir)
        .sql(queries.statement("unigram_base_scores"))
        .fetchall()
    )
    rows = sorted(queries.language_model_scores(spark, odd_corpus_dir).collect())
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
