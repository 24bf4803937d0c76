"""Tests for spelling variant grouping against a brute-force comparison, using synthetic misspellings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.llm import edit_scan, spelling_variants
from bourselake.llm.edit_scan import SortedWordLists
from bourselake.llm.spelling_variants import (
    MAX_WORDS_PER_LIST,
    group_spellings,
    explode_words,
)
from bourselake.storage.scratch import job_steps
from tests.llm.corpora import (
    make_df,
    keeps_clashes,
    to_sorted_tuples,
    with_clashing_columns,
)


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [candidate for candidate in counts if is_within_one_edit(word, candidate)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return to_sorted_tuples(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def one_edit_apart(*word_lists: list[str]) -> list[tuple[int, int]]:
    return sorted(
        zip(
            *SortedWordLists(
                sum(word_lists, []), np.array(list(map(len, word_lists)))
            ).one_edit_apart()
        )
    )


def make_occurrences_df(spark, counts):
    return make_df(
        spark, [(0, word) for word in Counter(counts).elements()], ("doc_id", "word")
    )


@settings(deadline=None, max_examples=300)
@given(st.sets(st.text("ab😀", max_size=6), max_size=40))
def test_scan_finds_exactly_the_pairs_at_edit_distance_one(vocabulary):
    words = sorted(vocabulary)
    expected = [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if is_within_one_edit(words[i], words[j])
    ]
    second_list_pairs = [(i + len(words), j + len(words)) for i, j in expected]
    assert one_edit_apart(words, words) == expected + second_list_pairs


def test_scan_reuses_dp_rows_and_prunes_non_matching_ranges(monkeypatch):
    words = ["".join(letters) for letters in product("abcd", repeat=5)]
    dp_rows = []
    original_next_rows = edit_scan._next_rows
    monkeypatch.setattr(
        edit_scan,
        "_next_rows",
        lambda *args: dp_rows.extend(args[1]) or original_next_rows(*args),
    )
    assert len(one_edit_apart(words)) == len(words) * 15 // 2
    n_brute_force_rows = 5 * len(words) * (len(words) - 1) // 2
    assert len(dp_rows) < n_brute_force_rows / 20


@pytest.mark.parametrize("list_words", [3, MAX_WORDS_PER_LIST])
def test_groups_match_brute_force(spark, list_words):
    rng = random.Random(11)
    words = {"".join(rng.choices("aabé😀￿", k=rng.randint(1, 7))) for _ in range(700)}
    counts = {word: rng.choice((1, 2, 2, 4, 8, 17, 40)) for word in sorted(words)}
    occurrences = with_clashing_columns(
        make_occurrences_df(spark, {**counts, None: 5})
    ).selectExpr("*", "7 AS n", "'x' AS head")
    actual = group_spellings(
        occurrences, min_length=1, min_count=2, list_words=list_words
    ).collect()
    assert to_sorted_tuples(actual) == expected_groups(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert any(row.form not in (None, row.root) for row in actual)


def test_long_variant_chain_resolves_to_root_and_ties_break_lexicographically(spark):
    chain = {"b" * step + "a" * (7 - step): 3 << step for step in range(8)}
    counts = {**chain, "house": 3, "mouse": 6, "louse": 6, "rare!": 2, "tiny": 9}
    rows_by_word = {
        row.word: row
        for row in group_spellings(make_occurrences_df(spark, counts)).collect()
    }
    assert {rows_by_word.pop(word).root for word in chain} == {"bbbbbbb"}
    assert to_sorted_tuples(rows_by_word.values()) == [
        ("house", "louse", "louse", 3, 2, 6),
        ("louse", None, "louse", 6, 2, None),
        ("mouse", None, "mouse", 6, 2, None),
    ]


def test_tie_break_uses_full_words_when_a_list_strips_their_suffix(spark):
    counts = {"aaaxzzzz": 1, "aaxzzzz": 1, "aaczzzz": 2, "aacxzzzz": 2}
    actual = group_spellings(
        make_occurrences_df(spark, counts), min_count=1, list_words=3
    ).collect()
    assert to_sorted_tuples(actual) == expected_groups(counts)


def test_list_sizes_stay_bounded_with_a_common_prefix(spark, without_broadcasts):
    words = [
        (1, "internationalisation" + "".join(suffix))
        for suffix in product("abcdef", repeat=4)
    ]
    with job_steps(spark, "test") as steps:
        entries = spelling_variants._build_bounded_lists(
            make_df(spark, words, ("n", "word")), 50, steps
        )
        sizes = [
            row["count"]
            for row in entries.groupBy("length", "head", "tail").count().collect()
        ]
    assert max(sizes) <= 50 and sum(sizes) <= 12 * len(words)


def test_extracts_latin_words_and_compares_long_words_without_truncation(spark):
    long_word = "ab" * 20_000
    texts = [
        None,
        "",
        "12 ?",
        "ÉCOLE×École, l'ŒUF2x",
        f"{long_word}c {long_word}c {long_word}",
    ]
    occurrences = explode_words(
        with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    )
    assert all(map(keeps_clashes, occurrences.collect()))
    actual = (
        group_spellings(occurrences, min_length=2, min_count=1)
        .select("word", "form")
        .collect()
    )
    assert dict(actual) == {
        "École×École": None,
        "uf": None,
        f"{long_word}c": None,
        long_word: f"{long_word}c",
    }


def test_empty_input_returns_no_rows_and_dominance_allowing_cycles_is_rejected(spark):
    occurrences = explode_words(make_df(spark, []))
    result_df = group_spellings(occurrences)
    assert (
        result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and result_df.collect() == []
    )
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(occurrences, dominance=1)
