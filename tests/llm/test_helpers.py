"""Tests for tokenization, the packed shuffle and connected components."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.llm.components import connected_components
from bourselake.llm.exchange import find_shared_postings
from bourselake.llm.frames import chunks
from bourselake.llm.words import ALPHANUMERIC, LOWER_CASE, WordBatch, sliding_reduce
from bourselake.storage.scratch import job_steps
from tests.llm.corpora import make_df, split_words

TEXTS = st.lists(
    st.none() | st.text("abAB é\t\n\x0b\x00\x85.😀", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = WordBatch(pa.array(texts, pa.string()), LOWER_CASE)
    expected = [word for text in texts for word in split_words(text, lower=True)]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_alphanumeric_tokenizer_splits_on_non_alphanumeric_ascii():
    text = "".join(f"a{chr(code)}" for code in range(300))
    expected = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    assert WordBatch(pa.array([text]), ALPHANUMERIC).data.split() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 99), max_size=30), st.integers(1, 12))
def test_sliding_reduce_aggregates_each_window(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_reduce(np.array(values, np.uint64), width, np.minimum).tolist()
        == expected
    )


def test_chunking_preserves_rows_and_order():
    texts = ["a" * 7, None, "b" * 50, "", "c" * 3, "d" * 9]
    batches = list(chunks([pa.record_batch({"text": texts})], chunk_bytes=10))
    assert (
        len(batches) > 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


@pytest.mark.parametrize("within_owner, more_owners", [(False, set()), (True, {100})])
def test_shared_postings_contain_only_duplicate_keys(
    spark, tiny_portions, within_owner, more_owners
):
    rows = [(owner, "hot") for owner in range(40)] + [
        (50, "pair"),
        (51, "pair"),
        (100, "twice twice"),
        (200, "once"),
    ]

    def build_postings(chunk):
        words = WordBatch(chunk["text"], LOWER_CASE)
        return words.hashes(), np.repeat(chunk["doc_id"].to_numpy(), words.counts)

    shared = find_shared_postings(
        make_df(spark, rows), build_postings, 5, within_owner
    ).collect()
    assert {row.owner for row in shared} == {*range(40), 50, 51} | more_owners
    assert len({row.key for row in shared}) == 2 + len(more_owners)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
        (500, 100),
    ]
    with job_steps(spark, "test") as steps:
        roots = dict(
            connected_components(spark.createDataFrame(edges), steps).collect()
        )
    assert roots == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 140), 500], 100),
    }
