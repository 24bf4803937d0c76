"""Tests for temperature-based source mixing."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from bourselake.llm import queries
from bourselake.llm.mixing import (
    MixTarget,
    mix_sources,
    solve_exponent,
    with_block_order,
)
from tests.llm.corpora import (
    make_df,
    keeps_clashes,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)

COLUMNS = ("doc_id", "text", "source")


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    tokens = np.array([100.0, 900.0])
    ones = np.ones(2)
    # The square roots of the token shares give weights of 1/4 and 3/4, which upsample the small source 2.5 times.
    entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert solve_exponent(
        tokens, ones, MixTarget(entropy=entropy), 1000
    ) == pytest.approx(0.5)
    assert solve_exponent(
        tokens, ones, MixTarget(entropy=1, max_epochs=2.5), 1000
    ) == pytest.approx(0.5)
    assert solve_exponent(tokens, ones, MixTarget(entropy=0.1), 1000) == 1
    assert solve_exponent(tokens, ones, MixTarget(entropy=5, max_epochs=9), 1000) == 0
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(tokens, ones, MixTarget(), 5000)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 60 + ["code"] * 40
    rows = [
        (doc_id, "w " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    return rows + [
        (None, "a b", "code"),
        (None, "a b", "code"),
        (2000, None, "code"),
        (2001, "", "blank"),
    ]


@pytest.mark.parametrize("budget", [None, 5000])
def test_each_source_meets_token_target_with_full_epochs_plus_a_partial_epoch(
    spark, without_broadcasts, corpus, budget
):
    mixture = mix_sources(
        with_clashing_columns(make_df(spark, corpus, COLUMNS)), MixTarget(budget=budget)
    )
    rows = mixture.rows.collect()
    sources = {row.source: row for row in mixture.sources.collect()}
    assert (
        set(sources) == {row.source for row in rows} == {"web", "books", "code", None}
    )
    assert 0 < mixture.exponent < 1 and all(map(keeps_clashes, rows))
    total_tokens = sum(len(split_words(text)) for _, text, _ in corpus)
    sample_counts = Counter(row.doc_id for row in rows)
    total_weight = sum(source.tokens**mixture.exponent for source in sources.values())
    for name, source in sources.items():
        target_tokens = (
            (budget or total_tokens) * source.tokens**mixture.exponent / total_weight
        )
        assert (
            abs(
                sum(len(split_words(row.text)) for row in rows if row.source == name)
                - target_tokens
            )
            <= 15.5
        )
        epochs = target_tokens / source.tokens
        repeat_counts = {
            sample_counts[doc_id]
            for doc_id, _, doc_source in corpus
            if doc_source == name and doc_id is not None
        }
        assert epochs <= 4.001 and repeat_counts <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_sampling_matches_sequential_scan_of_each_permutation(spark, corpus):
    docs = make_df(
        spark, [row for row in corpus if row[0] is not None and row[1]], COLUMNS
    )
    mixture = mix_sources(
        docs.selectExpr("*", "'x' AS epoch", "'y' AS block_order"), n_blocks=7
    )
    expected = []
    epochs_df = docs.selectExpr(
        "*", "xxhash64(0, doc_id, text) AS lot", "explode(sequence(0, 4)) AS epoch"
    )
    remaining_tokens = dict(mixture.sources.select("source", "target_tokens").collect())
    for row in (
        with_block_order(epochs_df, 7).orderBy("epoch", "block_order", "lot").collect()
    ):
        if 2 * remaining_tokens[row.source] > len(split_words(row.text)):
            expected.append((row.doc_id, row.epoch, row.block_order))
        remaining_tokens[row.source] -= len(split_words(row.text))
    assert to_sorted_tuples(
        mixture.rows.select("doc_id", "epoch", "block_order").collect()
    ) == to_sorted_tuples(expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    def sample_rows(partitions, seed):
        return to_sorted_tuples(
            mix_sources(
                make_df(spark, corpus, COLUMNS, partitions), seed=seed
            ).rows.collect()
        )

    assert sample_rows(1, 0) == sample_rows(7, 0) != sample_rows(7, 1)


def test_single_source_returns_each_row_once(spark):
    rows = [(1, "a", "web"), (2, "b " * 500_000, "web"), (3, "c d", "web")]
    assert to_sorted_tuples(
        row[:3] for row in mix_sources(make_df(spark, rows, COLUMNS)).rows.collect()
    ) == to_sorted_tuples(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "web")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_sources(make_df(spark, rows, COLUMNS)).rows.collect() == []


def test_query_preserves_corpus_size_and_rebalances_sources(spark, sample_dir):
    def count_words_by_source(docs):
        totals = Counter()
        for row in docs.collect():
            totals[row.source] += len(split_words(row.text))
        return np.array(list(totals.values()))

    before = count_words_by_source(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    after = count_words_by_source(queries.temperature_mix(spark, sample_dir))
    assert (
        after.sum() == pytest.approx(before.sum(), rel=0.02)
        and after.std() < 0.7 * before.std()
    )
