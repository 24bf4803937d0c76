"""Tests for license scanning. All notices and tags here are synthetic test data."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bourselake.llm import queries
from bourselake.llm.licenses import (
    NOTICE_PHRASES,
    LICENSE_CATEGORIES,
    evaluate_strictness,
    scan_licenses,
    to_postfix,
)
from tests.llm.corpora import (
    make_df,
    keeps_clashes,
    connect_sample_database,
    to_sorted_tuples,
    with_clashing_columns,
)

STRICTNESS = {
    "CC0-1.0": 0,
    "MIT": 1,
    "MIT WITH Own": 1,
    "GPL-2.0 WITH Own": 2,
    "GPL-3.0": 3,
    "CC-BY-NC-4.0": 4,
    "Own": 5,
}
OPERATORS = st.sampled_from(["AND", "OR"])
TREES = st.recursive(
    st.sampled_from(list(STRICTNESS)),
    lambda subtree: st.tuples(subtree, OPERATORS, subtree),
)


def render_expression(tree, parent_op=None) -> tuple[str, int]:
    """Return the expression tree's text, with minimal parentheses, and its recursively evaluated strictness."""
    if isinstance(tree, str):
        return tree, STRICTNESS[tree]
    op, (texts, values) = tree[1], zip(
        *(render_expression(operand, tree[1]) for operand in tree[::2])
    )
    text = f" {op} ".join(texts)
    return f"( {text} )" if (op, parent_op) == ("OR", "AND") else text, (
        min if op == "OR" else max
    )(values)


@given(TREES)
def test_postfix_evaluation_matches_recursive_evaluation(tree):
    text, expected = render_expression(tree)
    assert evaluate_strictness(to_postfix(text.split())) == expected


def test_automaton_matches_brute_force_phrase_search(spark):
    rng = random.Random(8)
    phrases = {phrase: re.findall("[a-z0-9]+", phrase) for phrase in NOTICE_PHRASES}
    fragments = [
        words[: len(words) - n_dropped]
        for words in phrases.values()
        for n_dropped in (0, 1)
    ]
    texts = [
        (doc_id, " ".join(sum(rng.choices(fragments, k=12), [])))
        for doc_id in range(100)
    ]
    for row in scan_licenses(
        make_df(spark, texts).selectExpr("*", "0 AS findings", "'x' AS n_words")
    ).collect():
        words = row.text.split()
        candidates = product(range(len(words)), phrases.items())
        expected = [
            (pos, phrase)
            for pos, (phrase, tokens) in candidates
            if words[pos : pos + len(tokens)] == tokens
        ]
        assert sorted(finding[:2] for finding in row.findings) == sorted(
            expected
        ) and row.n_words == len(words)


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("MIT OR GPL-3.0-only", "permissive"),
        ("MIT AND GPL-2.0+", "copyleft"),
        ("CC0-1.0 OR MIT AND GPL-3.0", "public-domain"),
        ("( CC0-1.0 OR MIT ) AND GPL-3.0", "copyleft"),
        ("MIT AND GPL-2.0-only WITH Classpath-exception-2.0", "weak-copyleft"),
        ("Apache-2.0 WITH LLVM-exception", "permissive"),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-own", "restricted"),
        ("MIT AND LicenseRef-own", "unknown"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, terms):
    assert (
        list(LICENSE_CATEGORIES)[evaluate_strictness(to_postfix(expression.split()))]
        == terms
    )


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "OR MIT", "( MIT", "MIT )", "( )", "MIT ( BSD )", "MIT BSD"],
)
def test_rejects_malformed_expressions(expression):
    assert to_postfix(expression.split()) is None


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert to_postfix(["("] * 5000 + ["MIT"] + [")"] * 5000) == ["MIT"]


def test_matches_phrases_and_tags_at_word_boundaries(spark):
    cases = {
        None: (0, [], [], None),
        "": (0, [], [], None),
        "submit license, mit licenses, émit license": (6, [], [], None),
        "Über CC\n_BY-NC; MIT  License mit license": (
            8,
            [1, 1, 4, 6],
            ["cc-by", "cc-by-nc", "mit"],
            "restricted",
        ),
        "/* SPDX-License-Identifier: (MIT or GPL-2.0) */": (
            8,
            [0],
            ["gpl", "mit"],
            "permissive",
        ),
        "spdx-license-identifier:GPL-2.0 WITH Own-exception\nOR MIT": (
            11,
            [0],
            ["gpl"],
            "weak-copyleft",
        ),
        "é SPDX-License-Identifier: MIT. Some prose": (7, [1], ["mit"], "permissive"),
        "SPDX-License-Identifier: MIT AND": (5, [0], ["unknown"], "unknown"),
        "word " * 600_000
        + "Apache License": (600_002, [600_000], ["apache"], "permissive"),
    }
    rows = scan_licenses(
        with_clashing_columns(make_df(spark, [(None, text) for text in cases] * 2))
    ).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (
            row.n_words,
            [finding.word for finding in row.findings],
            row.licenses,
            row.license_terms,
        ) == cases[row.text]
        assert keeps_clashes(row) and (
            0.5 < row.license_score <= 1 if row.findings else row.license_score == 0
        )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_sample_report_matches_reference_sql(spark, odd_corpus_dir):
    expected = connect_sample_database(odd_corpus_dir).sql(
        queries.statement("base_license_notices")
    )
    actual = queries.license_report(spark, odd_corpus_dir).collect()
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(
        expected.fetchall()
    )
    assert {row.labels for row in actual if row.base_labels == "cc-by"} == {
        "cc-by,cc-by-nc"
    }
