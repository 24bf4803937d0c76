"""Tests for the Jaccard similarity join, validated against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.llm import queries
from bourselake.llm.jaccard_join import (
    deduplicate_by_jaccard,
    find_similar_groups,
    find_similar_pairs,
)
from bourselake.llm.parity_sketches import BandSketches, ShingleSets
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    keeps_clashes,
    generate_words,
    connect_sample_database,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_expected_pairs(sets, threshold):
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if sets[left]
        and len(sets[left] & sets[right])
        >= Fraction(str(threshold)) * len(sets[left] | sets[right])
    }


def expected_groups(rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right in find_expected_pairs(sets, threshold):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return to_sorted_tuples(
        (doc_id, len(sets[doc_id]), min(groups[doc_id])) for doc_id in sets
    )


@pytest.fixture(scope="module")
def corpus():
    """Build near-duplicates around the threshold, a chain of successive edits, templated texts and edge cases."""
    rng, texts = random.Random(7), []
    for length in (4, 9, 18, 33, 66, 130, 260):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(20)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    template = generate_words(rng, 60)
    texts += [template + generate_words(rng, rng.randint(1, 14)) for _ in range(50)]
    long_text = generate_words(rng, 20_000)
    texts = [
        " ".join(words)
        for words in (*texts, long_text, apply_random_edits(rng, long_text, 40))
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a " * 50,
        "a " * 70,
    ]
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, block_weight", [(3, 0.9, 10**6), (5, 0.8, 3000), (1, 0.4, 8000)]
)
def test_groups_match_brute_force(spark, corpus, width, threshold, block_weight):
    actual = find_similar_groups(
        with_clashing_columns(make_df(spark, corpus)), width, threshold, block_weight
    ).collect()
    assert to_sorted_tuples(actual) == expected_groups(corpus, width, threshold)


def test_returns_each_similar_pair_of_distinct_sets_once(spark, corpus):
    canonical_ids = {}
    for doc_id, text in sorted(corpus):
        canonical_ids.setdefault(shingles(text, 5) or doc_id, doc_id)
    pairs_df, members_df = find_similar_pairs(make_df(spark, corpus), block_weight=5000)
    expected = find_expected_pairs(
        {doc_id: key for key, doc_id in canonical_ids.items() if key != doc_id}, 0.8
    )
    assert to_sorted_tuples(pairs_df.collect()) == to_sorted_tuples(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert dict(members_df.collect()) == {
        doc_id: canonical_ids[shingles(text, 5) or doc_id] for doc_id, text in corpus
    }


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers())
def test_sets_at_exact_threshold_share_enough_keys(n_common, n_left, n_right, salt):
    common = [f"c{salt}-{i}" for i in range(n_common)]
    texts = [
        common + [f"{side}{i}" for i in range(count)]
        for side, count in zip("lr", (n_left, n_right))
    ]
    threshold = Fraction(n_common, n_common + n_left + n_right)
    sketches = BandSketches.of(
        ShingleSets.of(pa.array(map(" ".join, texts)), 1), threshold
    )
    keys = [
        set(sketch_keys)
        for sketch_keys in np.split(sketches.keys, np.cumsum(sketches.n_keys)[:-1])
    ]
    assert any(
        len(keys[left] & keys[right]) >= max(sketches.must_share[[left, right]])
        for left in np.flatnonzero(sketches.set_numbers == 0)
        for right in np.flatnonzero(sketches.set_numbers == 1)
    )


EDGE_CASE_ID_ROWS = [
    (5, "a b c"),
    (5, "a b c"),
    (5, "x y z"),
    (None, "A b c"),
    (None, "p q"),
    (2, "x y z"),
    (7, ""),
    (8, None),
]


def test_rows_with_duplicate_or_null_ids_are_grouped_by_text(spark):
    expected = [
        (5, 1, 5),
        (5, 1, 5),
        (5, 1, 2),
        (None, 1, 5),
        (None, 1, None),
        (2, 1, 2),
        (7, 0, 7),
        (8, 0, 8),
    ]
    assert to_sorted_tuples(
        find_similar_groups(make_df(spark, EDGE_CASE_ID_ROWS)).collect()
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_clashing_columns(make_df(spark, EDGE_CASE_ID_ROWS))
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and all(map(keeps_clashes, rows))
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(
        [(5, "a b c"), (None, "p q"), (2, "x y z"), (7, ""), (8, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words, width, threshold", [(8, 5, "0.8"), (11, 3, "0.9")])
def test_unrelated_short_texts_have_no_key_collisions(n_words, width, threshold):
    texts = pa.array(
        [" ".join(f"{doc_id}-{i}" for i in range(n_words)) for doc_id in range(200_000)]
    )
    keys = BandSketches.of(ShingleSets.of(texts, width), Fraction(threshold)).keys
    assert len(np.unique(keys)) == len(keys)
