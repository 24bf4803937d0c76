"""Tests for SpotSigs fingerprints against word-chain sets computed in plain Python."""

from __future__ import annotations

import random
import re
import zlib
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bourselake.llm.spot_signatures import (
    ANCHOR_REACH,
    ANCHORS,
    SETS_PER_BLOCK,
    SKIPPED_WORDS,
    to_fingerprint,
    group_by_fingerprint,
    jaccard_similarity,
    spot_signatures,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    generate_words,
    to_sorted_tuples,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "word",
    "no anchors | here",
    "The",
    "THE ÉTÉ, of été",
    "the été été",
]


def chains(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    word_chains = {
        (
            word,
            *[
                next_word
                for next_word in words[i:]
                if next_word not in ANCHORS + SKIPPED_WORDS
            ][:2],
        )
        for i, word in enumerate(words)
        if word in ANCHORS
    }
    hashes = [zlib.crc32(word.encode()) for word in words]
    word_chains |= {
        tuple(words[i : i + 3])
        for i, word_hash in enumerate(hashes)
        if word_hash == min(hashes[max(i - 1, 0) : i + 2])
        and not set(words[max(i - ANCHOR_REACH, 0) : i + 1]) & set(ANCHORS)
    }
    return word_chains or {text} - {None, ""}


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def generate_words_with_anchors(rng, n_words):
    return [
        rng.choice(("the", "a", "is", "of", "and")) if rng.random() < 0.4 else word
        for word in generate_words(rng, n_words)
    ]


def test_signature_similarity_matches_jaccard_of_word_chains(spark):
    rng = random.Random(6)
    originals = [
        generate_words_with_anchors(rng, rng.randrange(1, 80)) for _ in range(40)
    ]
    pairs = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, 4)))
        for words in originals
    ]
    pairs += [
        *combinations(EDGE_CASE_TEXTS, 2),
        ("The cat sat on a red mat | Login", "The cat sat in a red cap. Share"),
    ]
    left, right = (spot_signatures(F.col(name)) for name in ("one", "other"))
    result_df = make_df(
        spark, [(0, *pair) for pair in pairs], ("doc_id", "one", "other")
    ).select(
        "one",
        "other",
        jaccard_similarity(left, right),
        jaccard_similarity(left, right, 0.9),
        to_fingerprint(left) == to_fingerprint(right),
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert jaccard(*map(chains, pairs[-1])) == 1 / 3
    for (
        left_text,
        right_text,
        similarity,
        pruned_similarity,
        same_fingerprint,
    ) in result_df.collect():
        assert similarity == jaccard(
            chains(left_text), chains(right_text)
        ) and same_fingerprint == (similarity == 1)
        assert (
            pruned_similarity == similarity
            or pruned_similarity is None
            and similarity < 0.9
        )


def test_single_anchor_does_not_dominate_fingerprint_of_non_english_text(spark):
    rng = random.Random(7)
    text_a, text_b = (
        " ".join("".join(rng.choices("абвгдежзик", k=6)) for _ in range(500))
        for _ in range(2)
    )
    pairs = [
        (1, f"{text_a} the end", f"{text_b} the end"),
        (2, f"{text_a} the end", text_a),
        (3, f"the {text_a}", text_a),
    ]
    signatures = (spot_signatures(F.col(name)) for name in ("one", "other"))
    similarities = dict(
        make_df(spark, pairs, ("doc_id", "one", "other"))
        .select("doc_id", jaccard_similarity(*signatures))
        .collect()
    )
    assert similarities[1] < 0.01 and min(similarities[2], similarities[3]) > 0.95


def test_signatures_cover_long_text_without_truncation(spark):
    text = " ".join(f"the w{i}" for i in range(150_000))
    assert (
        make_df(spark, [(1, text)])
        .select(F.size(spot_signatures(F.col("text"))))
        .first()[0]
        == 150_000
    )


@pytest.mark.parametrize("block_sets", [2, SETS_PER_BLOCK])
def test_groups_match_brute_force(spark, block_sets):
    rng = random.Random(8)
    texts = list(EDGE_CASE_TEXTS)
    for length in (15, 34, 66, 130):
        original = generate_words_with_anchors(rng, length)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, length // 12)))
            for _ in range(20)
        ]
    # Each of these texts is similar only to its neighbours, so most edges do not involve a pool's representative set.
    phrases = [f"the d{i} e{i}" for i in range(120)]
    texts += [" ".join(phrases[start : start + 40]) for start in range(0, 80, 3)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    chain_sets = {doc_id: chains(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in combinations(chain_sets, 2):
        if jaccard(chain_sets[left_id], chain_sets[right_id]) >= 0.8:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    docs = with_clashing_columns(make_df(spark, [*rows, rows[-1], (None, "all alone")]))
    actual = group_by_fingerprint(docs, block_sets=block_sets).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            *((doc_id, min(groups[doc_id])) for doc_id, _ in [*rows, rows[-1]]),
            (None, None),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_by_fingerprint(make_df(spark, [])).collect() == []
