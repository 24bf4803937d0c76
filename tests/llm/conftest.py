"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bourselake.llm import exchange


@pytest.fixture
def tiny_portions(spark, monkeypatch):
    """Simulate a hot key by passing each bucket to its reducer in batches of a few rows."""
    monkeypatch.setattr(exchange, "PORTION_BYTES", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="session")
def odd_corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory with the sample documents plus edge cases: nulls, blanks, unusual whitespace and casing."""
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = [
        None,
        "",
        " \t\r\n",
        "\x0bÀ\x0c à\u00a0b\x1f \x01",
        "MIT\u00a0License mit_license",
        "again " * 45,
    ] * 2
    edge_cases = pa.Table.from_pylist(
        [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)], docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, edge_cases]), corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)
