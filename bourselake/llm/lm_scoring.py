"""Score texts with a stored Kneser-Ney model.

All n-grams needed to score a token are in the model slice of the preceding word, so texts are scored in passes. In
each pass, workers memory-map a range of slices plus the small unigram tables, and sum the scores of the tokens in
those slices. The partial sums are then aggregated per text and joined back to the input. N-grams are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import group_indices, factorize
from bourselake.llm.frames import (
    chunks,
    open_corpus_steps,
    unique_column_name,
    with_computed_columns,
)
from bourselake.llm.kneser_ney import lookup_discounts, interpolate, padded_tokens
from bourselake.llm.ngram_model import NgramModel
from bourselake.llm.words import LOWER_CASE, WordBatch

# Approximate model bytes memory-mapped per pass (at least one slice). Should fit in a machine's page cache.
PASS_BYTES = 16 << 30

# Texts are scored in batches of about this size. Each batch accesses every shard in the pass.
_GROUP_BYTES = 4 << 20

_SUM_COLUMNS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "unigram_score": "double",
    "score": "double",
}


def _partial_sums(model: NgramModel, slices: range, chunk: pa.RecordBatch) -> dict:
    """Compute `_SUM_COLUMNS` for each text, counting only tokens whose preceding word belongs to `slices`."""
    words = WordBatch(chunk["text"], LOWER_CASE)
    tokens, positions = padded_tokens(words, model.order)
    slice_ids = model.slice_of(tokens.take(positions - 1))
    in_range = (slice_ids >= slices.start) & (slice_ids < slices.stop)
    positions, text_indices = (
        positions[in_range],
        group_indices(words.counts + 1)[in_range],
    )
    if not len(positions):
        return dict.fromkeys(_SUM_COLUMNS, np.zeros(len(chunk), np.int64))
    ngram_tokens = [
        tokens.take(positions - lag) for lag in reversed(range(model.order))
    ]

    unigram_keys, unigram_indices, _ = factorize(ngram_tokens[-1].copy())
    probabilities = 1 / (model.vocabulary + 1)
    for n, discounts in enumerate(model.discounts, 1):
        keys, indices, _ = (
            factorize(model.gram_keys(ngram_tokens[-n:]))
            if n > 1
            else (unigram_keys, unigram_indices, None)
        )
        counts = model.tables[f"grams_{n}"].look_up(keys)[:, 0]
        discounted_counts = (counts - lookup_discounts(counts, discounts))[indices]
        contexts = np.array([model.root])
        indices = 0
        if n > 1:
            keys, indices, _ = factorize(model.context_keys(ngram_tokens[-n:]))
            contexts = model.tables[f"contexts_{n}"].look_up(keys)
        probabilities = interpolate(
            discounted_counts,
            contexts[:, 0][indices],
            (contexts[:, 1:] @ discounts)[indices],
            probabilities,
        )

    counts = model.tables["tokens"].look_up(unigram_keys)[:, 0]
    sum_per_text = partial(np.bincount, minlength=len(chunk))
    unigram_log_probs = np.log10(
        (counts + 0.5) / (model.n_tokens + 0.5 * (model.vocabulary + 1))
    )
    return {
        "n_tokens": sum_per_text(text_indices),
        "n_known": sum_per_text(text_indices[(counts > 0)[unigram_indices]]),
        "unigram_score": sum_per_text(text_indices, unigram_log_probs[unigram_indices]),
        "score": sum_per_text(text_indices, np.log10(probabilities)),
    }


def score_texts(
    docs: DataFrame, model: NgramModel, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """Add language model scores for each row's full `text`.

    `n_tokens` counts the words plus the end-of-text token, and `n_known` counts those in the model's vocabulary.
    `score` is the log10 probability of the tokens, and `perplexity` is the inverse geometric mean of their
    probabilities. All out-of-vocabulary words share one vocabulary entry. As a baseline, `unigram_score` is the log10
    probability under a unigram model with add-0.5 smoothing.

    A null or empty text is scored as just the end-of-text token. Identical texts get identical scores.
    """
    n_slices = 2**model.slice_bits
    key_col = unique_column_name(docs, "_digest")
    slices_per_pass = math.ceil(n_slices / math.ceil(model.stored_bytes / pass_bytes))
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    chunker = partial(chunks, chunk_bytes=_GROUP_BYTES)
    texts = docs.select(digest.alias(key_col), "text")
    schema = ", ".join(map(" ".join, _SUM_COLUMNS.items()))
    with open_corpus_steps(docs, "scoring") as steps:
        pass_results = []
        for first_slice in range(0, n_slices, slices_per_pass):
            compute_sums = partial(
                _partial_sums, model, range(first_slice, first_slice + slices_per_pass)
            )
            sums = with_computed_columns(
                texts, {"text": F.col("text")}, compute_sums, schema, chunker
            )
            pass_results.append(
                steps.table(sums.drop("text").dropDuplicates([key_col]))
            )
        totals = (
            reduce(DataFrame.union, pass_results)
            .groupBy(key_col)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        scores = steps.result(
            totals.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )
    return (
        docs.drop(*scores.columns)
        .withColumn(key_col, digest)
        .join(scores, key_col)
        .drop(key_col)
    )
