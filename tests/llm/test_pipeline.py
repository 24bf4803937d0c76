"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bourselake.llm.mixing import mix_sources
from bourselake.llm.queries import default_piece_model
from bourselake.llm.sentence_pieces import decode_pieces
from bourselake.llm.tables import CORPUS_TABLES, read_corpus_table
from tests.llm.corpora import (
    apply_random_edits,
    generate_words,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_IDS = set(range(0, 300, 6))
COPY, NEAR_COPY, QUOTING, ONLY_A_QUOTE, EMPTY, NULL, LONG = range(1000, 1007)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_words = {doc_id: generate_words(rng, 150) for doc_id in range(300)}
    for doc_id in TOXIC_IDS:
        doc_words[doc_id][::40] = ["dolt"] * 4
    doc_words |= {
        COPY: doc_words[1],
        NEAR_COPY: apply_random_edits(rng, doc_words[2], 1),
        ONLY_A_QUOTE: doc_words[5][:60],
        EMPTY: [],
    }
    doc_words |= {
        QUOTING: ["before", *doc_words[3][:60], "after"],
        None: generate_words(rng, 40),
        LONG: generate_words(rng, 30_000),
    }
    texts = [
        *((doc_id, " ".join(words)) for doc_id, words in doc_words.items()),
        (NULL, None),
    ]
    rows = [
        dict(
            zip(
                COLUMNS,
                (doc_id, text, "en", "web" if i % 5 else None, len(text or "") or None),
            )
        )
        for i, (doc_id, text) in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[4]]), corpus_dir / "documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_IDS)} for doc_id in range(200)
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = []
    table_counts = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def spy_on(stage):
        def run(session, docs, corpus_dir):
            stage_inputs.append(docs.collect())
            table_counts.append(
                len(list(checkpoint_dir.glob("bourselake-stage-*/*/_SUCCESS")))
            )
            return stage(session, with_clashing_columns(docs), corpus_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    assert [list(rows[0].asDict()) for rows in stage_inputs] == [COLUMNS] * 5
    assert table_counts == [0, 1, 1, 1, 1] and not list(
        checkpoint_dir.glob("bourselake-stage-*")
    )
    raw, non_toxic, doc_deduped, passage_deduped, mixed = stage_inputs

    def get_dropped_ids(before, after):
        return set(
            Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)
        )

    assert get_dropped_ids(raw, non_toxic) == TOXIC_IDS
    assert get_dropped_ids(non_toxic, doc_deduped) == {4, COPY, NEAR_COPY}
    assert get_dropped_ids(doc_deduped, passage_deduped) == {ONLY_A_QUOTE}
    assert [
        (row.doc_id, row.text, row.n_chars)
        for row in passage_deduped
        if row not in doc_deduped
    ] == [(QUOTING, "before after", 12)]
    before, after = (
        sum(len(split_words(row.text)) for row in rows if row.source is None)
        for rows in (passage_deduped, mixed)
    )
    assert after > before and set(mixed) <= set(passage_deduped)
    decoded = (
        decode_pieces(encoded, default_piece_model()).select("doc_id", "text").collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text or "") for row in mixed
    )
    mixture = mix_sources(
        spark.createDataFrame(passage_deduped, CORPUS_TABLES["documents"]),
        n_blocks=corpus_pipeline.MIXING_BLOCKS,
    )
    actual, expected = (
        df.select("doc_id", "epoch", "block_order").collect()
        for df in (encoded, mixture.rows)
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected) and any(
        epoch for _, epoch, _ in actual
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_nulls_duplicates_and_long_text(
    spark, data_dir, name, stage
):
    long_text = " ".join(f"word{i}" for i in range(40_000))
    rows = [
        (None,) * 5,
        (1, "", None, None, 0),
        *[(2, "w1 w2", "en", None, 5)] * 2,
        (3, long_text, None, None, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, CORPUS_TABLES["documents"])
    ).selectExpr("*", "'x' AS epoch")
    output_counts = Counter(
        row.doc_id for row in stage(spark, docs, data_dir).collect()
    )
    assert (output_counts[2], output_counts[3]) == (
        1 if name == "ngram_jaccard_join" else 2,
        1,
    )
    # A row without words uses no token budget, so mixing samples it again if it comes first in the next epoch.
    assert {output_counts[None], output_counts[1]} <= (
        {1, 2} if name == "source_mixing" else {1}
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_empty_input(spark, data_dir, name, stage):
    assert (
        stage(
            spark,
            read_corpus_table(spark, data_dir, "documents").where("false"),
            data_dir,
        ).collect()
        == []
    )
