"""Small synthetic corpora and shared helpers for the corpus operator tests."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "_result",
    "_row_key",
    "_place",
    "_spans",
    "_lot",
    "_cut",
    "_salt",
    "owner",
    "key",
    "root",
    "tokens",
    "a.b",
)


def make_df(spark, rows, columns=("doc_id", "text"), partitions=3):
    """Build a DataFrame whose first column is an id and whose other columns are strings."""
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df):
    """Add columns with clashing names, which an operator must accept and preserve."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def keeps_clashes(row) -> bool:
    return all(row[name] == "mine" for name in CLASHING_COLUMNS)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Sample words from a Zipf-like distribution: a few are common and most are rare."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def connect_sample_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order. Values may be null."""
    return sorted(map(tuple, rows), key=repr)
