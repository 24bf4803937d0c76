"""Corpus tables, each stored as `NAME.parquet` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.operators.joins import estimate_size_bytes
from bourselake.storage.folder import escape_glob

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

# A table below this size is usually a single Parquet row group, which only one task can read.
_SINGLE_ROW_GROUP_BYTES = 24 << 20
_MIN_TASK_BYTES = 512 << 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table to parallelize expensive text processing; return a large table unchanged."""
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _SINGLE_ROW_GROUP_BYTES
        else df
    )
