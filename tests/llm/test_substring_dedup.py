"""Tests for repeated passage removal against a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest

from bourselake.llm import queries
from bourselake.llm.substring_dedup import (
    find_duplicate_factors,
    find_long_factors,
    remove_repeated_passages,
)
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


def expected_kept_words(rows, min_words):
    seen_windows, kept_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen_windows:
                removed_positions.update(range(start, start + min_words))
            seen_windows.add(window)
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return kept_words


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with overlapping quotations, multi-block near-duplicates, periodic text, and boilerplate in a third of the texts."""
    rng = random.Random(3)
    book = generate_words(rng, 3000)
    boilerplate = generate_words(rng, 25)
    texts = [
        book,
        apply_random_edits(rng, book, 100),
        book * 8,
        ["a"] * 21,
        ["a", "b", "c"] * 300,
        generate_words(rng, 800, vocabulary=3),
    ]
    for i in range(90):
        start = rng.randrange(400)
        quotation = book[start : start + rng.randint(15, 45)]
        texts.append(
            generate_words(rng, rng.randrange(300))
            + quotation
            + boilerplate * (i % 3 == 0)
            + generate_words(rng, 5)
        )
    texts = [
        "".join(word + rng.choice("   \n\t") for word in words) for words in texts
    ] + [None, "", " \r\n", "é"]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("min_words", [1, 4, 20, 50])
def test_removes_exactly_the_words_in_repeated_windows(spark, corpus, min_words):
    rows = remove_repeated_passages(
        with_clashing_columns(make_df(spark, corpus)), min_words
    ).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected_kept_words(
        corpus, min_words
    )
    assert {row.doc_id: row.n_words for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in corpus
    }
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) and keeps_clashes(row)
        for row in rows
    )


def test_result_is_independent_of_chunk_and_batch_sizes(spark, corpus, tiny_portions):
    rows = remove_repeated_passages(make_df(spark, corpus)).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected_kept_words(
        corpus, 20
    )


def test_every_factor_matches_an_earlier_span(spark, corpus):
    doc_words = {doc_id: split_words(text) for doc_id, text in corpus}
    factors = find_duplicate_factors(make_df(spark, corpus)).collect()
    assert factors
    for doc_id, start, end, source_id, source_start in factors:
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            doc_words[doc_id][start:end]
            == doc_words[source_id][source_start : source_start + end - start]
        )


def test_finds_match_across_greedy_factor_boundary():
    target = tuple(b"a b c d e".split())
    reference = tuple(b"a b c - a b c d - c d e".split())
    assert list(find_long_factors(target, reference, 3, same_block=False)) == [
        (0, 4, 4),
        (2, 5, 9),
    ]


def test_handles_whitespace_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b c y\ta b c "),
        (None, "a b c z"),
        (3, None),
        (4, "A b c"),
    ]
    actual = remove_repeated_passages(
        make_df(spark, rows).selectExpr("*", "'old' AS n_words"), 3
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_words, [*map(tuple, row.removed_spans)])
        for row in actual
    ) == to_sorted_tuples(
        [
            (1, "a b c", 3, []),
            (1, "a b c", 3, []),
            (2, " x\n\ny", 8, [(1, 4), (5, 8)]),
            (None, "z", 4, [(0, 3)]),
            (3, None, 0, []),
            (4, "A b c", 3, []),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, odd_corpus_dir):
    expected = (
        connect_sample_database(odd_corpus_dir)
        .sql(queries.statement("repeated_passage_removal"))
        .fetchall()
    )
    assert to_sorted_tuples(
        queries.repeated_passage_removal(spark, odd_corpus_dir).collect()
    ) == to_sorted_tuples(expected)
