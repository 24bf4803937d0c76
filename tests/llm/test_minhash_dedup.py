"""Tests for MinHash near-deduplication against a brute-force comparison and the probability definitions."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bourselake.llm import minhash_dedup, queries
from bourselake.llm.minhash import (
    HASHES_PER_BATCH,
    LshScheme,
    Tile,
    posterior_probabilities,
)
from bourselake.llm.minhash_dedup import BLOCK_WEIGHT, find_near_duplicates
from bourselake.llm.overlap_bounds import find_candidate_nodes
from bourselake.llm.parity_sketches import ShingleSets
from bourselake.storage.scratch import job_steps
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    generate_words,
    connect_sample_database,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)


def expected_rows(rows, width, threshold):
    tokenized = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold * len(shingle_sets[i] | shingle_sets[j]):
            merged = components[i] | components[j]
            for idx in merged:
                components[idx] = merged
    component_ids = [
        min({rows[idx][0] for idx in component} - {None}, default=None)
        for component in components
    ]
    return to_sorted_tuples(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def make_overlapping_sets(n_pairs, common, own):
    """Return pairs of shingle sets with a Jaccard similarity of `common / (common + 2 * own)`."""
    spans = (range(common + own), range(own, common + 2 * own))
    texts = [
        " ".join(f"{pair}-{word}" for word in span)
        for pair in range(n_pairs)
        for span in spans
    ]
    return ShingleSets.of(pa.array(texts), 1)


def test_posterior_probabilities_match_integrated_likelihood():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for agreements, posterior in enumerate(posterior_probabilities(32, Fraction(4, 5))):
        likelihood = similarity**agreements * (1 - similarity) ** (32 - agreements)
        assert posterior == pytest.approx(
            likelihood[similarity >= 0.8].sum() / likelihood.sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    "threshold, miss_probability", [(0.8, 1e-6), (0.5, 1e-3), (0.95, 1e-9), (1, 1e-6)]
)
def test_lsh_scheme_stays_within_miss_probability(threshold, miss_probability):
    scheme = LshScheme.design(threshold, miss_probability)
    survival_probs = np.ones(1)
    batch_pmf = [
        math.comb(32, m) * threshold**m * (1 - threshold) ** (32 - m)
        for m in range(HASHES_PER_BATCH + 1)
    ]
    false_negative_rate = (1 - threshold**scheme.band_width) ** scheme.n_bands
    for min_agreements in scheme.least_agreements:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        false_negative_rate += survival_probs[:min_agreements].sum()
        survival_probs[:min_agreements] = 0
    assert false_negative_rate <= miss_probability


def test_signature_agreements_are_binomial_with_no_false_negatives_at_threshold():
    scheme = LshScheme.design(0.8, 1e-6)
    bands, signatures = scheme.sign(make_overlapping_sets(3000, common=40, own=5))
    agreements = (signatures[::2] == signatures[1::2]).sum(axis=1)
    match_prob = 0.8 + 0.2 / 256
    assert agreements.mean() == pytest.approx(
        signatures.shape[1] * match_prob, rel=0.003
    )
    assert agreements.var() == pytest.approx(
        signatures.shape[1] * match_prob * (1 - match_prob), rel=0.1
    )
    assert (bands[::2] == bands[1::2]).any(axis=1).all() and not (
        bands[2::2] == bands[:-2:2]
    ).any()
    assert all(
        len(scheme.survivors(signatures, probe, np.array([probe + 1])))
        for probe in range(0, 6000, 2)
    )


def test_screening_rejects_dissimilar_pairs_and_exact_check_rejects_near_misses():
    scheme = LshScheme.design(0.8, 1e-6)
    for common, passes_screen, is_duplicate in (
        (8, False, False),
        (39, True, False),
        (40, True, True),
    ):
        shingle_sets = make_overlapping_sets(50, common, own=5)
        tile = Tile(scheme, scheme.sign(shingle_sets)[1], np.arange(100), None)
        assert set(tile.screen()) == {passes_screen} and len(
            set(tile.confirm(shingle_sets))
        ) == (50 if is_duplicate else 100)


@pytest.mark.parametrize(
    "width, threshold, block_weight", [(4, "0.8", BLOCK_WEIGHT), (2, "0.6", 3000)]
)
def test_components_match_brute_force(spark, width, threshold, block_weight):
    rng = random.Random(13)
    texts = [
        None,
        None,
        "",
        " \t",
        "One",
        "one\n",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a " * 9,
    ]
    for length in (12, 40, 90, 200):
        original = generate_words(rng, length)
        texts += [
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 20))
            )
            for _ in range(30)
        ]
    # Each of these texts is similar only to its neighbours, so no single candidate pool connects them all.
    texts += [
        " ".join(f"d{i}" for i in range(start, start + 60))
        for start in range(0, 200, 5)
    ]
    rows = list(zip(rng.sample(range(-99, 1000), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[20][0], "another text"),
        (None, texts[-5]),
        (None, "all alone"),
        (None, None),
    ]
    docs = with_clashing_columns(make_df(spark, rows)).selectExpr(
        "*", "1 AS node", "'x' AS kept", "2 AS component_id"
    )
    actual = find_near_duplicates(
        docs, width, float(threshold), block_weight=block_weight
    ).collect()
    assert to_sorted_tuples(actual) == expected_rows(rows, width, Fraction(threshold))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of nodes in each tile compared during a test."""
    sizes = []
    original_links = minhash_dedup._CandidateVerifier._links

    def links_spy(verifier, tiles):
        sizes.extend(
            row["count"]
            for row in tiles.groupBy("pool", "low_block", "high_block")
            .count()
            .collect()
        )
        return original_links(verifier, tiles)

    monkeypatch.setattr(minhash_dedup._CandidateVerifier, "_links", links_spy)
    return sizes


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(
    spark, tile_sizes, without_broadcasts
):
    rng = random.Random(14)
    original = generate_words(rng, 200)
    rows = [
        (doc_id, " ".join([*apply_random_edits(rng, original, 1), f"own{doc_id}"]))
        for doc_id in range(3000)
    ]
    result_df = find_near_duplicates(make_df(spark, rows), block_weight=70_000)
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 3 * len(rows)


def fill_template(variant: int, n_unique_words: int) -> str:
    return " ".join(
        [
            *(f"t{word}" for word in range(80)),
            *(f"{variant}-{word}" for word in range(n_unique_words)),
        ]
    )


def test_texts_sharing_only_a_template_scale_linearly(
    spark, tile_sizes, without_broadcasts
):
    rows = [(variant, fill_template(variant, 12)) for variant in range(3000)]
    rows += [
        (3000 + variant, fill_template(variant, 13)) for variant in range(0, 3000, 100)
    ]
    result_df = find_near_duplicates(make_df(spark, rows), block_weight=70_000)
    assert to_sorted_tuples(
        result_df.select("doc_id", "component_id").collect()
    ) == to_sorted_tuples((doc_id, doc_id % 3000) for doc_id, _ in rows)
    assert max(tile_sizes) < 300 and sum(tile_sizes) < 30 * len(rows)


def test_oversized_pools_have_no_false_negatives_at_threshold(spark):
    # Two of these texts are near-duplicates if they have at most 20 non-template words between them.
    for min_length in (0, 6, 10, 11):
        lengths = [
            min_length,
            min_length,
            *(11 + variant % 14 for variant in range(120)),
        ]
        rows = [
            (-variant, fill_template(variant, n_unique_words))
            for variant, n_unique_words in enumerate(lengths)
        ]
        actual = find_near_duplicates(
            make_df(spark, rows), width=1, block_weight=6000
        ).collect()
        assert to_sorted_tuples(actual) == expected_rows(rows, 1, Fraction(4, 5))


def test_every_cross_component_edge_connects_a_leading_node_to_a_candidate(spark):
    rng, threshold = random.Random(15), Fraction(3, 5)
    sets = [
        {
            *rng.sample("abcdefgh", rng.randint(1, 8)),
            *(f"{node // 2}-{i}" for i in range(node % 5)),
        }
        for node in range(200)
    ]
    texts = make_df(
        spark,
        [(node, " ".join(shingles)) for node, shingles in enumerate(sets)],
        ("node", "text"),
    )
    with job_steps(spark, "test") as steps:
        is_leading = dict(
            find_candidate_nodes(
                texts.selectExpr("*", "node DIV 2 AS root"), 1, threshold, steps
            ).collect()
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if i // 2 != j // 2
        and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    ]
    assert edges and all(is_leading[i] | is_leading[j] for i, j in edges)
    assert len(is_leading) < len(sets) and set(is_leading.values()) == {True, False}


def test_long_texts_are_compared_without_truncation(spark):
    words = [f"w{i}" for i in range(120_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[5000:])),
        (3, " ".join(words[:100_000] + words[:-20_001:-1])),
    ]
    assert to_sorted_tuples(
        find_near_duplicates(make_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    ) == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_components(spark):
    result_df = find_near_duplicates(make_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.collect() == []
    )


def test_query_matches_reference_sql(spark, odd_corpus_dir):
    expected = (
        connect_sample_database(odd_corpus_dir)
        .sql(queries.statement("minhash_duplicates"))
        .fetchall()
    )
    assert to_sorted_tuples(
        queries.minhash_duplicates(spark, odd_corpus_dir).collect()
    ) == to_sorted_tuples(expected)
