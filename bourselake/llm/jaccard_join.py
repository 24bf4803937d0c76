"""Exact Jaccard similarity self-join over document word n-grams, using parity sketches to find candidates.

1. Texts with identical shingles collapse into one set, so exact duplicates add no further work.
2. Each set is sketched per size band, and one shuffle finds the keys that occur in multiple sketches. Sets that
   share too few keys to have a match (the majority) are pruned.
3. The remaining sets are joined on their rarest shared keys, using only as many as the pigeonhole principle requires
   (prefix filtering). All sets with the same key go to the candidate pool of their minimum sketch id, which avoids
   enumerating pairs.
4. Pools are verified in tiles of bounded size, first by Hamming distance and then exactly.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import to_list_array
from bourselake.llm.components import connected_components, with_roots
from bourselake.llm.exchange import choose_bucket_count, find_shared_postings
from bourselake.llm.frames import (
    arrow_schema,
    map_chunks,
    open_corpus_steps,
    unique_column_name,
    with_group_aggregates,
)
from bourselake.llm.parity_sketches import BandSketches, ShingleSets, verify_candidates
from bourselake.storage.scratch import StepMaterializer

# Pools are split into blocks of about this weight, and a task holds at most two blocks. A set's weight is its
# shingle count plus a fixed overhead, which limits a block to roughly 2,000 sets.
BLOCK_WEIGHT = 1_000_000
_SET_OVERHEAD = 500

_ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"
_ROW_SCHEMA = """doc_id bigint, row_key string, set_id binary, n_shingles bigint,
           sketches array<struct<owner: bigint, must_share: bigint>>"""
_LINK_SCHEMA = "left_set binary, right_set binary, n_common bigint"


class _JaccardJoin:
    """A single run of the similarity join. The constructor materializes the candidate pools."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        threshold: float,
        block_weight: int,
        steps: StepMaterializer,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.steps = steps
        self.block_weight = block_weight
        docs = docs.selectExpr(
            "cast(doc_id AS bigint) AS doc_id", f"{_ROW_KEY} AS row_key", "text"
        )
        self.rows = steps.table(self._describe(docs))
        self.pools = steps.table(self._pool(steps.table(self._suspects(docs))))
        representatives = self.rows.groupBy("set_id").agg(
            F.min("row_key").alias("row_key")
        )
        texts = docs.join(
            representatives.join(self.pools, "set_id", "left_semi"), "row_key"
        )
        self.texts = steps.table(
            texts.select("set_id", "text").dropDuplicates(["set_id"])
        )

    def _describe(self, docs: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        def compute_set_metadata(chunk: pa.RecordBatch) -> dict:
            sets = ShingleSets.of(chunk["text"], width)
            sketches = BandSketches.of(sets, threshold)
            entries = pa.StructArray.from_arrays(
                [sketches.sketch_ids, sketches.must_share], ["owner", "must_share"]
            )
            return {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "set_id": sets.ids(),
                "n_shingles": sets.sizes,
                "sketches": to_list_array(
                    entries, np.bincount(sketches.set_numbers, minlength=len(chunk))
                ),
            }

        return map_chunks(docs, compute_set_metadata, _ROW_SCHEMA)

    def _suspects(self, docs: DataFrame) -> DataFrame:
        """Return the candidate sketches that share enough keys to have a match, with the shared keys in `keys`."""
        width, threshold = self.width, self.threshold

        def build_postings(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            sketches = BandSketches.of(
                ShingleSets.of(chunk["text"].unique(), width), threshold
            )
            return sketches.keys, np.repeat(sketches.sketch_ids, sketches.n_keys)

        n_shingles = self.rows.agg(F.sum("n_shingles")).first()[0] or 0
        n_buckets = choose_bucket_count(
            docs.sparkSession, n_shingles * min(1, 2 * (1 - threshold) / threshold)
        )
        shared_postings = find_shared_postings(
            docs.select("text"), build_postings, n_buckets, within_owner=False
        )
        sketches = self.rows.selectExpr(
            "set_id", f"n_shingles + {_SET_OVERHEAD} AS weight", "inline(sketches)"
        )
        shared_keys = shared_postings.groupBy("owner").agg(
            F.collect_set("key").alias("keys")
        )
        return (
            sketches.distinct()
            .join(shared_keys, "owner")
            .where("size(keys) >= must_share")
        )

    def _pool(self, candidates: DataFrame) -> DataFrame:
        """Assign sets to pools so that any two similar sets share at least one. Returns `pool`, `set_id`, `weight`."""
        postings = candidates.selectExpr("owner", "explode(keys) AS key")
        keys_by_frequency = (
            with_group_aggregates(postings, ["key"], F.count("*").alias("holders"))
            .groupBy("owner")
            .agg(
                F.sort_array(F.collect_list(F.struct("holders", "key")))["key"].alias(
                    "keys"
                )
            )
        )
        prefix_postings = self.steps.table(
            candidates.drop("keys")
            .join(keys_by_frequency, "owner")
            .selectExpr(
                "owner",
                "set_id",
                "weight",
                "explode(slice(keys, 1, size(keys) - must_share + 1)) AS key",
            )
        )
        pooled = with_group_aggregates(
            prefix_postings,
            ["key"],
            F.min("owner").alias("pool"),
            F.count("*").alias("holders"),
        )
        return pooled.where("holders > 1").select("pool", "set_id", "weight").distinct()

    def _verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified links in each tile; with `spanning`, return only enough to preserve connectivity.

        If a tile contains only probe sets, they are compared with each other. Otherwise they are compared with the
        non-probe sets.
        """
        width = self.width
        threshold = self.threshold
        schema = arrow_schema(_LINK_SCHEMA)

        def verify_tile(tile):
            tile = tile.sort_by(
                [("probe", "descending"), ("root", "ascending")]
            ).combine_chunks()
            n_probes = int(tile["probe"].to_numpy().sum())
            roots, groups = np.unique(tile["root"].to_numpy(), return_inverse=True)
            initial_groups, links = groups.copy(), []
            sets = ShingleSets.of(tile["text"].chunk(0), width)
            first_candidate = n_probes if n_probes < len(tile) else 0
            for probe, candidate, n_common in verify_candidates(
                sets, threshold, n_probes, first_candidate, groups
            ):
                low, high = sorted((groups[probe], groups[candidate]))
                if spanning:
                    groups[groups == high] = low
                else:
                    links.append((roots[low], roots[high], n_common))
            links += [
                (roots[new], roots[old], None)
                for old, new in set(zip(initial_groups, groups))
                if old != new
            ]
            return pa.Table.from_pylist(
                [dict(zip(schema.names, link)) for link in links], schema
            )

        tiles_with_text = tiles.join(self.texts, "set_id").select(
            "pool", "row", "column", "probe", "root", "text"
        )
        return tiles_with_text.groupBy("pool", "row", "column").applyInArrow(
            verify_tile, _LINK_SCHEMA
        )

    def _blocks(self, weight_expr: str) -> Column:
        return F.ceil(F.sum(F.expr(weight_expr)) / self.block_weight).cast("int")

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign sets to tiles so each set flagged `stray` is compared with every other in its pool exactly once."""
        with_block_counts = with_group_aggregates(
            members,
            ["pool"],
            self._blocks("if(stray, weight, 0)").alias("stray_blocks"),
            self._blocks("if(stray, 0, weight)").alias("other_blocks"),
        )
        block_expr = "if(stray, pmod(hash(set_id), stray_blocks), stray_blocks + pmod(hash(set_id), other_blocks))"
        paired_block_expr = (
            "explode(sequence(0, stray_blocks + if(stray, other_blocks, 0) - 1))"
        )
        return (
            with_block_counts.where("stray_blocks > 0")
            .selectExpr(
                "pool",
                "set_id",
                "root",
                f"{block_expr} AS block",
                f"{paired_block_expr} AS met",
            )
            .selectExpr(
                "*",
                "least(block, met) AS row",
                "greatest(block, met) AS column",
                "block <= met AS probe",
            )
        )

    def links(self) -> DataFrame:
        """Return every pair of distinct sets that meets the similarity threshold."""
        members = self.pools.selectExpr("*", "set_id AS root", "true AS stray")
        return self._verify(self._all_tiles(members), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return the connected components of the sets, without enumerating the pairs within them.

        A multi-block pool is first hash-partitioned twice with different salts and verified within each block, which
        connects a large cluster of near-duplicates in linear time. Only the sets still outside the pool's largest
        component then need to be compared with all others.
        """
        pools = self.steps.table(
            with_group_aggregates(
                self.pools, ["pool"], self._blocks("weight").alias("blocks")
            )
        )
        block_tiles = pools.selectExpr(
            "*", "explode(sequence(1, least(blocks, 2))) AS row"
        ).selectExpr(
            "*",
            "pmod(xxhash64(pool, row, set_id), blocks) AS column",
            "true AS probe",
            "set_id AS root",
        )
        components = connected_components(
            self._verify(block_tiles, spanning=True).drop("n_common"), self.steps
        )
        large_pools = pools.where("blocks > 1")
        if large_pools.count() == 0:
            return components
        members = self.steps.table(with_roots(large_pools, "set_id", components))
        largest_components = self.steps.table(
            members.groupBy("pool", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("pool")
            .agg(F.max(F.struct("weight", "root"))["root"].alias("largest"))
        )
        members = members.join(largest_components, "pool").selectExpr(
            "*", "root <> largest AS stray"
        )
        remaining_links = self._verify(self._all_tiles(members), spanning=True).drop(
            "n_common"
        )
        return connected_components(components.union(remaining_links), self.steps)

    def grouped_rows(self) -> DataFrame:
        """Return the rows with a `first` column holding the id and key of their group's first row (null ids last)."""
        rows_with_roots = with_roots(
            self.rows.drop("sketches"), "set_id", self.components()
        )
        rows = self.steps.table(
            rows_with_roots.withColumn(
                "root", F.expr("if(n_shingles = 0, binary(row_key), root)")
            )
        )
        first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))
        return with_group_aggregates(rows, ["root"], first_row.alias("first"))


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component) for every row.

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets is at least `threshold`. A text
    with fewer words forms a single shingle. A null or blank text has no shingles and is never linked. Each row is
    compared by its own text, even if its id is duplicated. Rows with a null id are linked like any other, and a group
    with only null ids has a null `component_id`.
    """
    with open_corpus_steps(docs, "jaccard") as steps:
        rows = _JaccardJoin(docs, width, threshold, block_weight, steps).grouped_rows()
        return steps.result(
            rows.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")
        )


def deduplicate_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each `find_similar_groups` group, preserving all columns.

    Rows without words are never treated as near-duplicates. Rows with the same id and text are reduced to one.
    """
    key_col = unique_column_name(docs, "_row_key")
    with open_corpus_steps(docs, "jaccard") as steps:
        rows = _JaccardJoin(docs, width, threshold, BLOCK_WEIGHT, steps).grouped_rows()
        duplicate_keys = steps.result(
            rows.where("row_key <> first.row_key")
            .select(F.col("row_key").alias(key_col))
            .distinct()
        )
    keyed_docs = docs.withColumn(key_col, F.expr(_ROW_KEY)).dropDuplicates([key_col])
    return keyed_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets (see `find_similar_groups`), and the document-to-set mapping.

    Rows with identical shingles form an equivalence class identified by its minimum id; a row without shingles is its
    own class. Links have `left_id`, `right_id` (both class ids) and `similarity`, and the mapping has `doc_id` and
    `class_id`. The number of links is quadratic in the size of a near-duplicate group, so prefer `find_similar_groups`
    unless you need the individual pairs.
    """
    with open_corpus_steps(docs, "jaccard") as steps:
        join = _JaccardJoin(docs, width, threshold, block_weight, steps)
        classes = steps.table(
            join.rows.groupBy("set_id", "n_shingles").agg(
                F.min("doc_id").alias("class_id")
            )
        )
        links = (
            join.links()
            .join(classes.toDF("left_set", "left_size", "one"), "left_set")
            .join(classes.toDF("right_set", "right_size", "other"), "right_set")
            .selectExpr(
                "if(one < other, one, other) AS left_id",
                "if(one < other, other, one) AS right_id",
                "n_common / (left_size + right_size - n_common) AS similarity",
            )
        )
        members = join.rows.join(classes.drop("n_shingles"), "set_id")
        members = members.selectExpr(
            "doc_id", "if(n_shingles = 0, doc_id, class_id) AS class_id"
        )
        return steps.result(links), steps.result(members)
