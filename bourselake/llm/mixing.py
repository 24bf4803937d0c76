"""Temperature-based sampling of corpus sources.

A source's weight is its token share raised to an exponent, then normalised: 1 preserves the corpus distribution, and
0 gives uniform weights. The exponent is found by bisection. Each source then fills its share of the token budget
with full epochs and one partial epoch. Each epoch visits the source's document blocks in a different order, so the
partial epoch's cutoff is found from cumulative block totals, without sorting an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourselake.llm.frames import open_corpus_steps, unique_column_name
from bourselake.operators.joins import look_up

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target entropy and sampling limits for a mixture.

    `entropy` is the target entropy of the weights, in bits. If unset, the target is interpolated by `flattening`
    between the corpus entropy (0) and that of uniform weights (1). No source is repeated more than `max_epochs`
    times, even if the entropy target is then missed. `budget` is the number of tokens to sample, and defaults to
    the corpus token count.
    """

    entropy: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None


@dataclass(frozen=True)
class Mixture:
    """The sampled rows, and a per-source summary with `source`, `tokens`, `weight` and `target_tokens`."""

    rows: DataFrame
    sources: DataFrame
    exponent: float


def _bisect(predicate: Callable[[float], bool], good: float, bad: float) -> float:
    """Return the point closest to `bad` that satisfies a monotone predicate, or `good` if none does."""
    if predicate(bad):
        return bad
    for _ in range(_BISECTION_STEPS):
        midpoint = (good + bad) / 2
        good, bad = (midpoint, bad) if predicate(midpoint) else (good, midpoint)
    return good


def solve_exponent(
    tokens: np.ndarray, n_sources: np.ndarray, target: MixTarget, budget: float
) -> float:
    """Return the exponent that meets `target`, given that `n_sources[i]` sources have `tokens[i]` tokens each."""

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (n_sources @ tokens**exponent)

    def entropy(exponent: float) -> float:
        return -n_sources @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    def within_epoch_limit(exponent: float) -> bool:
        return np.max(
            budget * compute_weights(exponent) / tokens
        ) <= target.max_epochs * (1 + 1e-12)

    if not within_epoch_limit(1):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {target.max_epochs} epochs of the corpus."
        )
    target_entropy = (
        entropy(1) + target.flattening * (entropy(0) - entropy(1))
        if target.entropy is None
        else target.entropy
    )
    return max(
        _bisect(lambda exponent: entropy(exponent) >= target_entropy, 0.0, 1.0),
        _bisect(within_epoch_limit, 1.0, 0.0),
    )


def _find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row, by `order_col`, to overrun the `rest` budget, with `rest` set to what remains."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("tokens")
    return df.withColumn("rest", F.col("rest") - preceding_tokens).where(
        "0 <= rest AND rest < tokens"
    )


def _source_key() -> Column:
    return F.array(F.col("source").cast("string"))


def _lot(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _block_order(
    seed: int, n_blocks: int, source: Column, lot: Column, epoch: str
) -> Column:
    return F.xxhash64(
        F.lit(seed), source, F.col(epoch).cast("bigint"), F.pmod(lot, F.lit(n_blocks))
    )


def with_block_order(df: DataFrame, n_blocks: int, seed: int = 0) -> DataFrame:
    """Add the `block_order` that `mix_sources` assigns with the same parameters. Requires an `epoch` column."""
    return df.withColumn(
        "block_order", _block_order(seed, n_blocks, _source_key(), _lot(seed), "epoch")
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    n_blocks: int | None = None,
) -> Mixture:
    """Sample rows so that each `source` gets its temperature-scaled share of the budget, to within half a document.

    `tokens` is a row's size and defaults to its word count. Sampled rows keep all their columns and gain a zero-based
    `epoch` and a `block_order`: sorting by these two permutes each source's blocks and interleaves the sources.
    The sample depends on ids, texts, `seed` and the `n_blocks` per source, but never on partitioning.

    A null source is treated as a separate source. Rows without tokens use no budget and are sampled like adjacent
    rows, while sources without tokens are excluded. Rows with the same id and text are sampled together.
    """
    tokens = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        if tokens is None
        else tokens
    )
    source_key, row_hash = _source_key(), _lot(seed)
    token_counts = docs.select(
        source_key.alias("source_key"),
        row_hash.alias("lot"),
        F.greatest(tokens, F.lit(0)).alias("tokens"),
    )
    token_sum = F.sum("tokens").alias("tokens")

    with open_corpus_steps(docs, "mixing") as steps:
        doc_sizes = steps.table(token_counts)
        sources = steps.table(
            doc_sizes.groupBy("source_key")
            .agg(token_sum, F.count("*").alias("n_rows"))
            .where("tokens > 0")
        )
        # Safe to collect: T tokens give fewer than sqrt(2T) distinct totals, regardless of the number of sources.
        histogram = (
            sources.groupBy("tokens")
            .agg(F.count("*"), F.max("n_rows"))
            .toArrow()
            .sort_by("tokens")
        )
        totals, n_sources, n_rows = (
            column.to_numpy().astype(float) for column in histogram.columns
        )
        budget = float(totals @ n_sources if target.budget is None else target.budget)
        exponent = (
            solve_exponent(totals, n_sources, target, budget) if len(histogram) else 1.0
        )

        # The default limits both block count and block size to about the square root of the largest source's row count.
        block_order = partial(
            _block_order, seed, n_blocks or math.isqrt(int(n_rows.max(initial=0))) + 1
        )

        weight = F.pow("tokens", exponent) / max(
            float(n_sources @ totals**exponent), 1.0
        )
        plan = steps.result(
            sources.withColumn("weight", weight)
            .withColumn(
                "target_tokens", F.round(F.col("weight") * budget).cast("bigint")
            )
            .selectExpr(
                "*",
                "target_tokens DIV tokens AS last_epoch",
                "target_tokens % tokens AS rest",
            )
        )
        planned_docs = look_up(
            doc_sizes,
            plan.select("source_key", "last_epoch", "rest"),
            ["source_key"],
            "inner",
            "lot",
        )
        planned_docs = planned_docs.withColumn(
            "block_order", block_order(F.col("source_key"), F.col("lot"), "last_epoch")
        )
        block_totals = planned_docs.groupBy("source_key", "rest", "block_order").agg(
            token_sum
        )
        cutoff_blocks = steps.table(
            _find_first_over_budget(block_totals, "block_order").drop("tokens")
        )
        cutoff_candidates = (
            planned_docs.drop("rest")
            .join(cutoff_blocks, ["source_key", "block_order"])
            .groupBy("source_key", "last_epoch", "rest", "block_order", "lot")
            .agg(token_sum)
        )
        # Sample the rows that sort before the cutoff, plus the row at the cutoff if more than half of it fits.
        cutoff_expr = (
            "struct(last_epoch AS epoch, block_order, lot, 2 * rest > tokens AS fits)"
        )
        key_col = unique_column_name(docs, "_source_key")
        cutoff_col = unique_column_name(docs, "_cut")
        cutoffs = steps.result(
            _find_first_over_budget(cutoff_candidates, "lot").selectExpr(
                f"source_key AS {key_col}", f"{cutoff_expr} AS {cutoff_col}"
            )
        )

    hash_col = unique_column_name(docs, "_lot")
    sampled = (
        look_up(
            docs.withColumns({key_col: source_key, hash_col: row_hash}),
            cutoffs,
            [key_col],
            "inner",
            hash_col,
        )
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col(cutoff_col)["epoch"]))
        )
        .withColumn(
            "block_order", block_order(F.col(key_col), F.col(hash_col), "epoch")
        )
        .where(
            f"struct(epoch, block_order, {hash_col} AS lot, false AS fits) < {cutoff_col}"
        )
    )
    report = plan.selectExpr(
        "source_key[0] AS source", "tokens", "weight", "target_tokens"
    )
    return Mixture(sampled.drop(key_col, hash_col, cutoff_col), report, exponent)
