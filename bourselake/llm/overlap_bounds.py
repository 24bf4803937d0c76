"""Overlap bounds that prune candidate pairs of texts that look similar only because they share a template.

Two sets of sizes a <= b reach a Jaccard similarity of t only if they share at least t (a + b) / (1 + t) shingles. That
is at least 2t / (1 + t) of the smaller set, and at least t of the larger. A shingle that occurs in only one component
cannot be shared across components. Counting a text's remaining shingles, in linear time, therefore determines whether
it can have a new edge at all, and whether it can be the smaller set of that edge. Both bounds are exact.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import to_list_array
from bourselake.llm.frames import map_chunks
from bourselake.llm.parity_sketches import ShingleSets
from bourselake.operators.joins import look_up
from bourselake.storage.scratch import StepMaterializer


def _shingle_postings(texts: DataFrame, width: int) -> DataFrame:
    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(chunk["text"], width)
        return {
            "node": chunk["node"],
            "root": chunk["root"],
            "own": to_list_array(sets.shingles.view("i8"), sets.sizes),
        }

    sets = map_chunks(
        texts.select("node", "root", "text"),
        extract_shingles,
        "node bigint, root bigint, own array<bigint>",
    )
    return sets.selectExpr(
        "node", "root", "bigint(size(own)) AS n_shingles", "explode(own) AS shingle"
    )


def find_candidate_nodes(
    texts: DataFrame, width: int, threshold: Fraction, steps: StepMaterializer
) -> DataFrame:
    """Return each `node` in `texts(node, root, text)` that may match a node of another root, with a `leads` flag.

    `leads` marks nodes that can be the smaller set of a match, so pairs where neither has it can be skipped.
    """
    postings = _shingle_postings(texts, width)
    numerator = threshold.numerator
    denominator = threshold.denominator
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("several")
    )
    shared_shingles = steps.table(shingle_flags.where("several").select("shingle"))
    shared_counts = (
        look_up(postings, shared_shingles, ["shingle"], "left_semi", spread_by="node")
        .groupBy("node", "n_shingles")
        .count()
    )
    return shared_counts.where(
        f"count * {denominator} >= n_shingles * {numerator}"
    ).selectExpr(
        "node",
        f"count * {denominator + numerator} >= n_shingles * {2 * numerator} AS leads",
    )
