"""Train an interpolated modified Kneser-Ney n-gram model on a full corpus, without pruning.

Every count is a sum by key, pre-aggregated before each shuffle and sharded by the hash of the full n-gram, so
frequent words do not create hot shards. Each order's reducer writes its shard and emits two outputs: a continuation
count for each n-gram's suffix, and each n-gram's contribution to its context's totals.

The shuffle data is several times larger than the model, so n-grams are counted a few slices at a time. They are sliced
by their second-to-last word, which is shared by an n-gram, its context, and its suffixes down to the bigram.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bourselake.llm.arrays import combine, find_runs
from bourselake.llm.exchange import (
    PACKED_SCHEMA,
    RecordChunks,
    pack_records,
    records,
    reduce_buckets,
    map_to_buckets,
)
from bourselake.llm.frames import open_corpus_steps, total_text_bytes
from bourselake.llm.hash_arrays import ShardedCountTable
from bourselake.llm.kneser_ney import estimate_discounts, padded_tokens
from bourselake.llm.words import LOWER_CASE, WordBatch
from bourselake.storage.scratch import create_scratch_folder

# Approximate maximum amount of input text per shard.
SHARD_TEXT_BYTES = 6 << 20

# Log2 of the maximum number of slices and of the minimum number of shards per slice.
_MOST_SLICE_BITS, _LEAST_SHARD_BITS = 4, 3


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as sharded count tables.

    Table `tokens` holds raw token counts. `grams_n` holds n-gram counts, which are continuation counts below the
    highest order. `contexts_n` holds, for each n-gram context, the sum of its counts and how many of them are
    1, 2, and 3 or more; `root` holds the same for the empty context. `discounts[n - 1]` applies to order n.
    """

    order: int
    slice_bits: int
    tables: Mapping[str, ShardedCountTable]
    n_tokens: int = 0
    vocabulary: int = 0
    root: tuple[int, ...] = ()
    discounts: tuple[tuple[float, ...], ...] = ()
    stored_bytes: int = 0

    def slice_of(self, words: np.ndarray) -> np.ndarray:
        """Return the slice id of each word hash."""
        return words >> 1 >> (63 - self.slice_bits)

    def _keys(self, words: list[np.ndarray], slicing_word: np.ndarray) -> np.ndarray:
        hash_mask = np.uint64(2 ** (64 - self.slice_bits) - 1)
        return slicing_word & ~hash_mask | reduce(combine, words) & hash_mask

    def gram_keys(self, words: list[np.ndarray]) -> np.ndarray:
        """Return n-gram keys, given one array of word hashes per position."""
        return self._keys(words, words[-2]) if len(words) > 1 else words[0]

    def context_keys(self, words: list[np.ndarray]) -> np.ndarray:
        """Return the context key of each n-gram."""
        return self._keys(words[:-1], words[-2])


def _ngram_dtype(order: int) -> np.dtype:
    return np.dtype([("words", "<u8", (order,)), ("count", "<u8")])


_CONTEXT_DTYPE = np.dtype([("key", "<u8"), ("total", "<u8"), ("classes", "<u4", (3,))])


def _table_order(table: str) -> int:
    return 1 if table == "tokens" else int(table.rpartition("_")[2])


def _sum_by_key(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and the per-key sums with one column per count array."""
    sort_indices = np.argsort(keys)
    starts, sizes = find_runs(keys[sort_indices])
    sums = [
        np.diff(
            np.cumsum(column[sort_indices], dtype=np.int64)[starts + sizes - 1],
            prepend=0,
        )
        for column in counts
    ]
    return sort_indices[starts], np.array(sums).T


def _aggregate_ngrams(
    model: NgramModel, words: list[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the sorted keys and aggregated records."""
    keys = model.gram_keys(words)
    indices, sums = _sum_by_key(keys, counts)
    distinct_ngrams = np.array([word[indices] for word in words]).T
    return keys[indices], records(
        _ngram_dtype(len(words)), count=sums[:, 0], words=distinct_ngrams
    )


def _aggregate_contexts(
    keys: np.ndarray, totals: np.ndarray, count_classes: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum totals and count classes by context and return the sorted keys and aggregated records."""
    indices, sums = _sum_by_key(keys, totals, *count_classes)
    return keys[indices], records(
        _CONTEXT_DTYPE, key=keys[indices], total=sums[:, 0], classes=sums[:, 1:]
    )


def _aggregate_records(
    model: NgramModel, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate n-gram or context records by key."""
    if rows.dtype == _CONTEXT_DTYPE:
        return _aggregate_contexts(rows["key"].copy(), rows["total"], rows["classes"].T)
    return _aggregate_ngrams(model, list(rows["words"].T), rows["count"])


def _pack_by_shard(
    model: NgramModel, table: str, keys: np.ndarray, rows: np.ndarray
) -> pa.RecordBatch:
    return pack_records(table, model.tables[table].shard_of(keys), rows)


def _plan_passes(n_slices: int) -> Iterator[range]:
    """Group slices into passes that shrink as the model grows, keeping their combined disk usage roughly constant."""
    start = 0
    while start < n_slices:
        end = start + math.ceil((n_slices - start) / 4)
        yield range(start, end)
        start = end


def _count_slices(model: NgramModel, docs: DataFrame, slices: range) -> DataFrame:
    """Compute per-chunk counts of the tokens and highest-order n-grams in the given slices."""

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, positions = padded_tokens(
            WordBatch(chunk["text"], LOWER_CASE), model.order
        )
        slice_ids = model.slice_of(tokens)
        in_slice = (slice_ids >= slices.start) & (slice_ids < slices.stop)
        unigrams = tokens[positions[in_slice[positions]]]
        ends = positions[in_slice[positions - 1]]
        words = [tokens[ends - offset] for offset in reversed(range(model.order))]
        yield _pack_by_shard(
            model,
            "tokens",
            *_aggregate_ngrams(model, [unigrams], np.ones(len(unigrams), np.uint8)),
        )
        yield _pack_by_shard(
            model,
            f"grams_{model.order}",
            *_aggregate_ngrams(model, words, np.ones(len(ends), np.uint8)),
        )

    return map_to_buckets(docs, count_chunk)


def _reduce_shards(
    model: NgramModel,
    packed: DataFrame,
    shards: range,
    tables_to_write: list[str],
    tables_to_forward: list[str],
) -> DataFrame:
    """Aggregate the given tables' records by key, then write their shards or forward their sums."""
    dtypes = {
        table: (
            _CONTEXT_DTYPE
            if table.startswith("contexts")
            else _ngram_dtype(_table_order(table))
        )
        for table in (*tables_to_write, *tables_to_forward)
    }

    def reduce_shard(shard: int, chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in chunks:
            for table, rows in chunk.items():
                totals[table] = _aggregate_records(
                    model,
                    (
                        np.concatenate([totals[table][1], rows])
                        if table in totals
                        else rows
                    ),
                )
        for table in tables_to_forward:
            yield _pack_by_shard(model, table, *totals[table])
        # Forwarded records also reach shards of other slices, whose stored tables must not be overwritten.
        for table in tables_to_write if shard in shards else ():
            keys, rows = totals[table]
            model.tables[table].write(
                shard,
                keys,
                np.column_stack([rows[name] for name in rows.dtype.names[1:]]),
            )
            order = _table_order(table)
            if table.startswith("grams") and order > 1:
                words = list(rows["words"].T)
                counts = rows["count"].copy()
                yield _pack_by_shard(
                    model,
                    f"grams_{order - 1}",
                    *_aggregate_ngrams(model, words[1:], np.ones(len(keys), np.uint8)),
                )
                count_classes = (counts == 1, counts == 2, counts > 2)
                yield _pack_by_shard(
                    model,
                    f"contexts_{order}",
                    *_aggregate_contexts(
                        model.context_keys(words), counts, count_classes
                    ),
                )

    # Write empty shards too, so that a missing file is always an error.
    all_shards = packed.sparkSession.range(shards.start, shards.stop, numPartitions=1)
    return reduce_buckets(
        packed.union(all_shards.selectExpr("id", "''", "X''")),
        dtypes,
        reduce_shard,
        PACKED_SCHEMA,
    )


def _with_table_statistics(
    spark: SparkSession, model: NgramModel, n_shards: int
) -> NgramModel:
    """Scan every shard once and return the model with its table statistics and discounts populated."""
    stat_names = ("keys", "total", "n1", "n2", "n3", "n4", "bytes")

    def summarize_shards(batches):
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for name, table in model.tables.items():
                shard = table.read(shard_id)
                keys_per_code, counts = (
                    np.bincount(shard.codes, minlength=len(shard.rows)),
                    shard.rows[:, 0],
                )
                counts_of_counts = (
                    keys_per_code[counts == count].sum() for count in (1, 2, 3, 4)
                )
                n_bytes = sum(array.nbytes for array in vars(shard).values())
                row = dict(
                    zip(
                        stat_names,
                        map(
                            int,
                            (
                                len(shard.codes),
                                keys_per_code @ counts,
                                *counts_of_counts,
                                n_bytes,
                            ),
                        ),
                    )
                )
                yield pa.RecordBatch.from_pylist([{"name": name, **row}])

    summaries = spark.range(n_shards).mapInArrow(
        summarize_shards, f"name string, {' bigint, '.join(stat_names)} bigint"
    )
    totals = {
        row.name: row
        for row in summaries.groupBy("name").sum().toDF("name", *stat_names).collect()
    }
    ngram_stats = [totals[f"grams_{order}"] for order in range(1, model.order + 1)]
    return replace(
        model,
        n_tokens=totals["tokens"]["total"],
        vocabulary=totals["tokens"]["keys"],
        root=(
            ngram_stats[0]["total"],
            ngram_stats[0].n1,
            ngram_stats[0].n2,
            ngram_stats[0]["keys"] - ngram_stats[0].n1 - ngram_stats[0].n2,
        ),
        discounts=tuple(
            estimate_discounts((row.n1, row.n2, row.n3, row.n4)) for row in ngram_stats
        ),
        stored_bytes=sum(row["bytes"] for row in totals.values()),
    )


def train_ngram_model(
    docs: DataFrame, order: int = 3, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> NgramModel:
    """Train a model on all texts and store it in the shared scratch folder until the application ends.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end marker is appended, so a null or empty text
    has one token. Every row is counted, including duplicates. Empty input produces a model with an empty
    vocabulary. Tokens are identified by 64-bit hashes, and longer n-grams by their shard plus 48 more bits.
    """
    if order < 2:
        raise ValueError("A Kneser-Ney model needs an order of at least 2.")
    spark = docs.sparkSession
    docs = docs.select("text")
    shard_bits = max(
        math.ceil(math.log2(total_text_bytes(docs) // shard_text_bytes + 1)),
        _LEAST_SHARD_BITS,
    )
    slice_bits = min(shard_bits - _LEAST_SHARD_BITS, _MOST_SLICE_BITS)
    model_dir = create_scratch_folder(spark, "ngrams")
    layouts = {"tokens": (32, 1), "grams_1": (32, 1)}
    for n in range(2, order + 1):
        layouts |= {f"grams_{n}": (16, 1), f"contexts_{n}": (16, 4)}
    tables = {
        name: ShardedCountTable(f"{model_dir}/{name}", shard_bits, *layout)
        for name, layout in layouts.items()
    }
    model = NgramModel(order, slice_bits, tables)

    with open_corpus_steps(docs, "counting") as steps:
        shards_per_slice = 2 ** (shard_bits - slice_bits)
        unigrams = []
        for slices in _plan_passes(2**slice_bits):
            shards = range(
                slices.start * shards_per_slice, slices.stop * shards_per_slice
            )
            packed = _reduce_shards(
                model,
                _count_slices(model, docs, slices),
                shards,
                ["tokens", f"grams_{order}"],
                [],
            )
            for n in range(order - 1, 1, -1):
                packed = _reduce_shards(
                    model, packed, shards, [f"contexts_{n + 1}", f"grams_{n}"], []
                )
            unigrams.append(
                steps.table(
                    _reduce_shards(model, packed, shards, ["contexts_2"], ["grams_1"])
                )
            )
        steps.table(
            _reduce_shards(
                model,
                reduce(DataFrame.union, unigrams),
                range(2**shard_bits),
                ["grams_1"],
                [],
            )
        )
    return _with_table_statistics(spark, model, 2**shard_bits)
