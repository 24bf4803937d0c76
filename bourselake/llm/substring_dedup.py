"""Substring deduplication: remove passages that occur earlier in the corpus, using relative Lempel-Ziv parsing.

Texts are split into blocks of words. Each block is greedily factorized against the earlier blocks that share content
with it, and factors of at least `min_words` words are the duplicate spans. Two corpus-wide indexes select these
reference blocks, which avoids parsing a block against references that would only produce literals:

1. The anchor of a window of `min_words` words is its minimizer: the shorter n-gram in it with the smallest hash. Equal
   windows have equal anchors, and only a fifth of all n-grams are anchors, so one small shuffle filters out most of
   the corpus.
2. Each window with a repeated anchor is looked up in an index of such windows to find an earlier block containing it.

Hashes are only used to select references. Factors are found by comparing words, so no word is removed in error.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import (
    combine,
    find_sorted,
    group_indices,
    mix64,
    concat_ranges,
    find_runs,
)
from bourselake.llm.exchange import (
    RecordChunks,
    choose_bucket_count,
    assign_buckets,
    pack_records,
    records,
    reduce_buckets,
    map_to_buckets,
    find_shared_postings,
)
from bourselake.llm.frames import (
    map_chunks,
    open_corpus_steps,
    total_text_bytes,
    unique_column_name,
    with_computed_columns,
)
from bourselake.llm.words import VERBATIM, WordBatch, sliding_reduce, to_utf8_bytes

# Chosen so that a window's index within its block fits in one byte. Consecutive blocks overlap by the window length
# minus one word.
WINDOWS_PER_BLOCK = 256

# Corpus order: by id (nulls last), then by text hash.
_DOCUMENT_KEY = f"coalesce(cast(doc_id AS bigint), {2**63 - 1})"
_TEXT_HASH = "xxhash64(text)"

_BLOCK_KEYS = ("document", "version", "block")
_SOURCE_BLOCK_KEYS = ("source_document", "source_version", "source_block")
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("place", "<i8", 3)])
_BLOCK_PAIR_DTYPE = np.dtype([("place", "<i8", 3), ("source", "<i8", 3)])
_FACTOR_COLUMNS = (
    "document",
    "version",
    "start",
    "end",
    "source_document",
    "source_start",
)
_BYTES_PER_WORD = 6


def _compute_anchors(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the n-gram hash at each word, the minimum hash in the window starting there, and n-grams per window."""
    ngrams_per_window = min_words * 2 // 5 + 1
    ngram_hashes = sliding_reduce(words.hashes(), min_words - ngrams_per_window + 1)
    return (
        ngram_hashes,
        sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum),
        ngrams_per_window,
    )


def _find_repeated_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """For each document (`owner`), return its `anchors` that occur more than once in the corpus."""

    def build_postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(chunk["text"], VERBATIM)
        ngram_hashes, window_minima, ngrams_per_window = _compute_anchors(
            words, min_words
        )
        starts, _ = words.windows(min_words)
        # An n-gram is a minimizer if its hash equals the largest minimum among the windows that contain it.
        padded_minima = np.zeros(len(ngram_hashes) + ngrams_per_window - 1, np.uint64)
        padded_minima[starts + ngrams_per_window - 1] = window_minima[starts]
        anchor_positions = np.flatnonzero(
            sliding_reduce(padded_minima, ngrams_per_window, np.maximum) == ngram_hashes
        )
        anchors_per_text = np.diff(np.searchsorted(anchor_positions, words.bounds))
        return mix64(ngram_hashes[anchor_positions]), np.repeat(
            chunk["owner"].to_numpy(), anchors_per_text
        )

    n_buckets = choose_bucket_count(
        docs.sparkSession,
        total_text_bytes(docs) / _BYTES_PER_WORD / (min_words / 5 + 1),
    )
    shared_postings = find_shared_postings(
        docs.select("owner", "text"), build_postings, n_buckets, within_owner=True
    )
    return shared_postings.groupBy("owner").agg(F.collect_set("key").alias("anchors"))


def _find_candidate_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the blocks that contain a window with a repeated anchor, along with the indices of those `windows`."""

    def extract_blocks(chunk: pa.RecordBatch) -> dict:
        words = WordBatch(chunk["text"], VERBATIM)
        starts, counts = words.windows(min_words)
        text_indices = group_indices(counts)
        anchors = chunk["anchors"]
        repeated_keys = (
            anchors.value_parent_indices().to_numpy() << 32
            | anchors.flatten().to_numpy() & 0xFFFFFFFF
        )
        window_keys = text_indices << 32 | mix64(
            _compute_anchors(words, min_words)[1][starts]
        ).astype(np.uint32)
        matches, _ = find_sorted(np.sort(repeated_keys), window_keys)
        text_indices, (blocks, windows) = text_indices[matches], np.divmod(
            concat_ranges(0, counts)[matches], WINDOWS_PER_BLOCK
        )
        run_starts, run_lengths = find_runs(text_indices, blocks)
        text_indices, blocks, windows = (
            text_indices[run_starts],
            blocks[run_starts],
            windows.astype(np.uint8),
        )
        ends = np.minimum(
            (blocks + 1) * WINDOWS_PER_BLOCK + min_words - 1, words.counts[text_indices]
        )
        return {
            "document": chunk["document"].take(text_indices),
            "version": chunk["version"].take(text_indices),
            "block": blocks,
            "text": list(
                map(words.excerpt, text_indices, blocks * WINDOWS_PER_BLOCK, ends)
            ),
            "windows": [
                windows[start : start + length].tobytes()
                for start, length in zip(run_starts, run_lengths)
            ],
        }

    candidate_docs = docs.join(_find_repeated_anchors(docs, min_words), "owner")
    blocks = map_chunks(
        candidate_docs,
        extract_blocks,
        "document bigint, version bigint, block bigint, text binary, windows binary",
    )
    return blocks.dropDuplicates(list(_BLOCK_KEYS))


def _pair_reference_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Pair blocks with reference blocks, such that every repeated window has an earlier occurrence in one of them.

    A window that repeats within a chunk references its first occurrence there, and only that occurrence is indexed.
    This avoids skew: even a passage in a third of all documents creates neither a hot bucket nor a hot reference.
    """
    n_buckets = choose_bucket_count(
        blocks.sparkSession,
        blocks.agg(F.sum(F.octet_length("windows"))).first()[0] or 0,
    )

    def map_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunk = chunk.sort_by([(name, "ascending") for name in _BLOCK_KEYS])
        block_keys = np.column_stack([chunk[name].to_numpy() for name in _BLOCK_KEYS])
        words = WordBatch(chunk["text"], VERBATIM)
        windows = chunk["windows"].to_pylist()
        block_indices = group_indices(np.array([len(offsets) for offsets in windows]))
        starts = words.bounds[block_indices] + np.frombuffer(
            b"".join(windows), np.uint8
        )
        word_hashes = words.hashes()
        window_hashes = sliding_reduce(word_hashes, min_words)[starts]
        order = np.argsort(window_hashes)
        run_starts, run_lengths = find_runs(window_hashes[order])
        first_indices = np.minimum.reduceat(order, run_starts)
        # Derive the bucket from bits beyond the window hash, so the effective key width grows with the corpus.
        buckets = assign_buckets(
            window_hashes[first_indices] ^ word_hashes[starts[first_indices]], n_buckets
        )
        yield pack_records(
            "window",
            buckets,
            records(
                _WINDOW_DTYPE,
                hash=window_hashes[first_indices],
                place=block_keys[block_indices[first_indices]],
            ),
        )
        source_indices = np.repeat(first_indices, run_lengths)
        pair_keys = np.unique(
            (block_indices[order] * len(chunk) + block_indices[source_indices])[
                order != source_indices
            ]
        )
        block_pairs = records(
            _BLOCK_PAIR_DTYPE,
            place=block_keys[pair_keys // len(chunk)],
            source=block_keys[pair_keys % len(chunk)],
        )
        yield pack_records(
            "route",
            assign_buckets(combine(pair_keys, block_pairs["place"][:, 0]), n_buckets),
            block_pairs,
        )

    def reduce_bucket(_: int, record_chunks: RecordChunks) -> Iterator[pa.RecordBatch]:
        first_occurrences = np.empty(0, _WINDOW_DTYPE)
        for record_chunk in record_chunks:
            windows = np.concatenate([first_occurrences, record_chunk["window"]])
            block_pairs = record_chunk["route"]
            order = np.argsort(windows["hash"])
            _, run_lengths = find_runs(windows["hash"][order])
            is_duplicate = np.repeat(run_lengths > 1, run_lengths)
            run_lengths = run_lengths[run_lengths > 1]
            duplicates = windows.take(order[is_duplicate])
            duplicates = duplicates.take(
                np.lexsort((*duplicates["place"].T[::-1], group_indices(run_lengths)))
            )
            is_first = concat_ranges(0, run_lengths) == 0
            first_occurrences = np.concatenate(
                [windows.take(order[~is_duplicate]), duplicates[is_first]]
            )
            targets = np.concatenate(
                [duplicates["place"][~is_first], block_pairs["place"]]
            )
            sources = np.concatenate(
                [
                    np.repeat(duplicates["place"][is_first], run_lengths - 1, axis=0),
                    block_pairs["source"],
                ]
            )
            yield pa.record_batch(
                [*targets.T, *sources.T], [*_BLOCK_KEYS, *_SOURCE_BLOCK_KEYS]
            )

    output_schema = ", ".join(
        f"{name} bigint" for name in (*_BLOCK_KEYS, *_SOURCE_BLOCK_KEYS)
    )
    return reduce_buckets(
        map_to_buckets(blocks, map_chunk),
        {"window": _WINDOW_DTYPE, "route": _BLOCK_PAIR_DTYPE},
        reduce_bucket,
        output_schema,
    ).distinct()


def find_long_factors(
    target: tuple[bytes, ...],
    reference: tuple[bytes, ...],
    min_words: int,
    same_block: bool,
) -> Iterator[tuple[int, int, int]]:
    """Greedily parse `target` against `reference`, yielding the start, end and source offset of each long factor.

    A greedy parse can split a long match into two short ones, so after each factor, parsing resumes at the first window
    that crosses its end. When a block is its own reference, the source must start before the target position.
    """
    index = defaultdict(list)
    for source in range(len(reference) - min_words + 1):
        index[reference[source : source + min_words]].append(source)

    def match_length(start: int, source: int) -> int:
        length = min_words
        max_length = min(len(target) - start, len(reference) - source)
        while (
            length < max_length and target[start + length] == reference[source + length]
        ):
            length += 1
        return length

    start = 0
    while start + min_words <= len(target):
        sources = index.get(target[start : start + min_words])
        if sources and same_block:
            sources = [source for source in sources if source < start]
        if sources:
            length, source = max(
                (match_length(start, source), -source) for source in sources
            )
            yield start, start + length, -source
            start += length - min_words
        start += 1


def _compute_factors(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")

    def factorize_chunk(chunk: pa.RecordBatch) -> dict:
        factors = []
        target_keys = zip(*(chunk[name].to_pylist() for name in _BLOCK_KEYS))
        source_keys = zip(*(chunk[name].to_pylist() for name in _SOURCE_BLOCK_KEYS))
        for target_key, source_key, *texts in zip(
            target_keys,
            source_keys,
            to_utf8_bytes(chunk["text"]),
            to_utf8_bytes(chunk["reference"]),
        ):
            target, reference = (tuple(text.split()) for text in texts)
            offset, source_offset = (
                target_key[2] * WINDOWS_PER_BLOCK,
                source_key[2] * WINDOWS_PER_BLOCK,
            )
            factors += [
                (
                    *target_key[:2],
                    offset + start,
                    offset + end,
                    source_key[0],
                    source_offset + source_start,
                )
                for start, end, source_start in find_long_factors(
                    target, reference, min_words, target_key == source_key
                )
            ]
        return dict(
            zip(
                _FACTOR_COLUMNS,
                np.array(factors, np.int64).reshape(-1, len(_FACTOR_COLUMNS)).T,
            )
        )

    keyed_docs = docs.selectExpr(
        f"{_DOCUMENT_KEY} AS document", f"{_TEXT_HASH} AS version", "text"
    )
    with open_corpus_steps(docs, "passages") as steps:
        blocks = steps.table(
            _find_candidate_blocks(
                keyed_docs.withColumn("owner", F.xxhash64("document", "version")),
                min_words,
            )
        )
        block_texts = blocks.select(*_BLOCK_KEYS, "text")
        pairs = steps.table(_pair_reference_blocks(blocks, min_words)).join(
            block_texts, list(_BLOCK_KEYS)
        )
        pairs = pairs.join(
            block_texts.toDF(*_SOURCE_BLOCK_KEYS, "reference"), list(_SOURCE_BLOCK_KEYS)
        )
        return steps.result(
            map_chunks(
                pairs,
                factorize_chunk,
                ", ".join(f"{name} bigint" for name in _FACTOR_COLUMNS),
            )
        )


def find_duplicate_factors(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Return the long factors as `doc_id`, word offsets `start` and `end` (exclusive), `source_id` and `source_start`.

    The source is an earlier occurrence of the same words, not necessarily the first. Factors may overlap.
    """
    return _compute_factors(docs, min_words).selectExpr(
        f"nullif(document, {2**63 - 1}) AS doc_id",
        "start",
        "end",
        f"nullif(source_document, {2**63 - 1}) AS source_id",
        "source_start",
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(words: WordBatch, text_index: int, spans: list[dict]) -> bytes:
    """Remove word spans from a text, including the whitespace after each span."""
    text = words.texts[text_index]
    first_word = words.bounds[text_index]
    end_word = words.bounds[text_index + 1]
    offsets = np.append(
        words.starts[first_word:end_word] - words.text_starts[text_index], len(text)
    )
    boundaries = [
        0,
        *(offsets[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining_text.rstrip() if boundaries[-2] == len(text) else remaining_text


def _cut(chunk: pa.RecordBatch) -> dict:
    words = WordBatch(chunk["text"], VERBATIM)
    removed_spans = [_merge_spans(spans or []) for spans in chunk["spans"].to_pylist()]
    texts = [
        _remove_spans(words, i, spans) if spans else words.texts[i]
        for i, spans in enumerate(removed_spans)
    ]
    null_mask = chunk["text"].is_null().to_numpy(zero_copy_only=False)
    return {
        "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [
            sum(span["end"] - span["start"] for span in spans)
            for spans in removed_spans
        ],
        "removed_spans": removed_spans,
    }


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also starts at an earlier position in the input.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. Words are split on ASCII whitespace and
    compared verbatim, and the remaining text keeps its formatting. All rows are returned, with the added columns
    `n_words` (before removal), `n_removed` and `removed_spans` (zero-based word offsets, end exclusive).

    Null text stays null. Rows with the same id and text are treated as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash.
    """
    key_col = unique_column_name(docs, "_place")
    spans_col = unique_column_name(docs, "_spans")
    duplicate_spans = (
        _compute_factors(docs, min_words)
        .groupBy(F.struct("document", "version").alias(key_col))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_col))
    )
    keyed_docs = docs.withColumn(
        key_col, F.expr(f"struct({_DOCUMENT_KEY} AS document, {_TEXT_HASH} AS version)")
    )
    output_schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
    inputs = {"text": F.col("text"), "spans": F.col(spans_col)}
    return with_computed_columns(
        keyed_docs.join(duplicate_spans, key_col, "left"), inputs, _cut, output_schema
    ).drop(key_col, spans_col)
