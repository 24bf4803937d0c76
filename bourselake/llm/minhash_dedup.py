"""Near-deduplication with MinHash LSH. Candidates are pruned by a sequential Bayesian test, then verified exactly.

1. Compute a signature for every text, and collapse texts with identical shingle sets into one node.
2. Nodes that share an LSH bucket are candidates. Assign them to a pool keyed by the bucket's minimum node id, which
   avoids materializing pairs.
3. Compare each pool in tiles of bounded size. A tile is first screened on signatures alone (`minhash`). Texts are
   joined only to the nodes in the remaining pairs, which are then verified on their full shingle sets.
4. The first pass compares each node in just one of its pools, which connects even a very large cluster of near
   duplicates in linear time. Then, in every pool, nodes outside the largest component are compared with all others.
5. Pools where those nodes span multiple blocks are processed last, because a template shared by many texts would make
   the work quadratic. An exact bound (`overlap_bounds`) first rules out pairs that cannot meet the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import to_list_array
from bourselake.llm.components import connected_components, with_roots
from bourselake.llm.frames import map_chunks, open_corpus_steps, with_group_aggregates
from bourselake.llm.minhash import LshScheme, Tile
from bourselake.llm.overlap_bounds import find_candidate_nodes
from bourselake.llm.parity_sketches import ShingleSets
from bourselake.operators.joins import look_up
from bourselake.operators.ranking import first_per_group
from bourselake.storage.scratch import StepMaterializer

# Target weight per block; a tile holds one or two blocks. A node's weight is its shingle count plus a fixed overhead.
BLOCK_WEIGHT = 500_000
_NODE_OVERHEAD = 500

_SIGNATURE_SCHEMA = "doc_id bigint, row_key string, digest binary, n_shingles bigint, bands array<bigint>, signature binary"
_TILE_KEYS = ("pool", "low_block", "high_block")


def _compute_signatures(docs_df: DataFrame, width: int, scheme: LshScheme) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], width)
        bands, signatures = scheme.sign(sets)
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "digest": sets.ids(),
            "n_shingles": sets.sizes,
            "bands": to_list_array(bands.ravel(), np.full(len(batch), scheme.n_bands)),
            "signature": [signature.tobytes() for signature in signatures],
        }

    return map_chunks(docs_df, compute_batch_signatures, _SIGNATURE_SCHEMA)


def _build_candidate_pools(nodes_df: DataFrame) -> DataFrame:
    """Return `pool`, `node` and `weight`, such that any two nodes with a matching band share at least one pool."""
    bands_df = nodes_df.selectExpr(
        "node", f"n_shingles + {_NODE_OVERHEAD} AS weight", "explode(bands) AS band"
    )
    bucketed_df = with_group_aggregates(
        bands_df, ["band"], F.min("node").alias("pool"), F.count("*").alias("holders")
    )
    return bucketed_df.where("holders > 1").select("pool", "node", "weight").distinct()


def _build_tile(scheme: LshScheme, rows: pa.Table) -> Tile:
    """Build a `Tile` from its rows, which must be sorted by block."""
    low_block = rows["low_block"][0].as_py()
    high_block = rows["high_block"][0].as_py()
    signatures = np.frombuffer(
        b"".join(rows["signature"].to_pylist()), np.uint8
    ).reshape(len(rows), -1)
    split_index = (
        None
        if low_block == high_block
        else int(np.searchsorted(rows["block"].to_numpy(), high_block))
    )
    return Tile(scheme, signatures, rows["root"].to_numpy(), split_index)


class _CandidateVerifier:
    """Verifies candidate pairs within each pool and computes the resulting connected components."""

    def __init__(
        self,
        docs_df: DataFrame,
        nodes_df: DataFrame,
        width: int,
        scheme: LshScheme,
        block_weight: int,
        steps: StepMaterializer,
    ):
        self.width = width
        self.scheme = scheme
        self.block_weight = block_weight
        self.steps = steps
        self.pools = steps.table(_build_candidate_pools(nodes_df))
        candidates_df = nodes_df.select("node", "row_key", "signature").join(
            self.pools, "node", "left_semi"
        )
        self.candidates = steps.table(candidates_df)
        texts_df = docs_df.join(
            self.candidates.select("row_key", "node"), "row_key"
        ).select("node", "text")
        self.texts = steps.table(texts_df.dropDuplicates(["node"]))

    def _links(self, tiles_df: DataFrame) -> DataFrame:
        """Return a two-column edge list between component roots, sufficient to connect each tile's verified pairs."""
        width, scheme = self.width, self.scheme

        def screen_tile(rows):
            rows = rows.sort_by("block")
            return rows.filter(_build_tile(scheme, rows).screen())

        def verify_tile(rows):
            rows = rows.sort_by("block")
            groups = _build_tile(scheme, rows).confirm(
                ShingleSets.of(rows["text"].combine_chunks(), width)
            )
            return pa.table({"one": rows["root"], "other": groups}).filter(
                pc.not_equal(rows["root"], groups)
            )

        signatures_df = tiles_df.join(self.candidates, "node").select(
            *_TILE_KEYS, "block", "node", "root", "signature"
        )
        screened_df = signatures_df.groupBy(*_TILE_KEYS).applyInArrow(
            screen_tile, signatures_df.schema
        )
        return (
            screened_df.join(self.texts, "node")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(verify_tile, "one bigint, other bigint")
        )

    def _blocks(self, weight_expr: str) -> Column:
        return F.ceil(F.expr(weight_expr) / self.block_weight)

    def _homes(self) -> DataFrame:
        """Assign each node a primary pool (its minimum pool id), and count the `blocks` the assigned nodes need."""
        primary_pools_df = self.pools.groupBy("node", "weight").agg(
            F.min("pool").alias("pool")
        )
        return self.steps.table(
            with_group_aggregates(
                primary_pools_df, ["pool"], self._blocks("sum(weight)").alias("blocks")
            )
        )

    def _layouts(self, members_df: DataFrame) -> DataFrame:
        """Return the pools that still have pairs to compare, with a block count for each of three node categories.

        Nodes with `leads` set are "settled" if they are in the pool's `largest` component, and "stray" otherwise. The
        rest are "passive". A pool is skipped if all its nodes were already compared in the same `earlier_tile`.
        """
        component_stats_df = members_df.groupBy("pool", "root").agg(
            F.expr("sum(if(leads, weight, 0)) AS weight"),
            F.expr("sum(if(leads, 0, weight)) AS passive_weight"),
            F.min("earlier_tile").alias("low"),
            F.max("earlier_tile").alias("up"),
        )
        layouts_df = component_stats_df.groupBy("pool").agg(
            F.max(F.struct("weight", "root"))["root"].alias("largest"),
            self._blocks("max(weight)").alias("settled_blocks"),
            self._blocks("sum(weight) - max(weight)").alias("stray_blocks"),
            self._blocks("sum(passive_weight)").alias("passive_blocks"),
            (F.min("low") == F.max("up")).alias("compared"),
        )
        has_pairs = (
            "settled_blocks > 0 AND stray_blocks + passive_blocks > 0 AND NOT compared"
        )
        return self.steps.table(layouts_df.where(has_pairs))

    def _extended(
        self, components_df: DataFrame, members_df: DataFrame, layouts_df: DataFrame
    ) -> DataFrame:
        """Update the connected components with the edges found in the given pools.

        Stray blocks are compared with every block; settled and passive blocks only with blocks of other categories.
        """
        stray_offset = "settled_blocks"
        passive_offset = "settled_blocks + stray_blocks"
        block_expr = f"""CASE WHEN NOT leads THEN {passive_offset} + pmod(hash(node), passive_blocks)
                         WHEN root = largest THEN pmod(hash(node), settled_blocks)
                         ELSE {stray_offset} + pmod(hash(node), stray_blocks) END"""
        first_paired_block = f"if(leads AND root = largest, {stray_offset}, 0)"
        paired_block_expr = f"explode(sequence({first_paired_block}, {passive_offset} + if(leads, passive_blocks, 0) - 1))"
        block_pairs_df = members_df.join(layouts_df, "pool").selectExpr(
            "pool",
            "node",
            "root",
            f"{block_expr} AS block",
            f"{paired_block_expr} AS met",
        )
        tiles_df = block_pairs_df.selectExpr(
            "*", "least(block, met) AS low_block", "greatest(block, met) AS high_block"
        )
        return connected_components(
            components_df.union(self._links(self.steps.table(tiles_df))), self.steps
        )

    def _linkable(self, members_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Filter to pool members that could still match another component, with updated `root` and `leads` columns."""
        nodes_df = self.steps.table(
            with_roots(members_df.select("node").distinct(), "node", components_df)
        )
        candidates_df = find_candidate_nodes(
            self.texts.join(nodes_df, "node"),
            self.width,
            self.scheme.threshold,
            self.steps,
        )
        return self.steps.table(
            members_df.drop("root", "leads").join(
                nodes_df.join(candidates_df, "node"), "node"
            )
        )

    def components(self) -> DataFrame:
        """Return the connected components as `node` and `root` columns.

        Multi-block primary pools are hash-partitioned twice with different salts, so that their blocks overlap.
        """
        primary_pools_df = self._homes()
        primary_tiles_df = primary_pools_df.selectExpr(
            "*", "explode(sequence(0, least(blocks - 1, 1))) AS deal"
        ).selectExpr(
            "pool",
            "node",
            "node AS root",
            "deal * blocks + pmod(xxhash64(deal, node), blocks) AS block",
            "block AS low_block",
            "block AS high_block",
        )
        components_df = connected_components(self._links(primary_tiles_df), self.steps)
        visited_df = primary_pools_df.selectExpr(
            "node", "if(blocks = 1, pool, ~node) AS earlier_tile"
        )
        members_df = self.steps.table(
            with_roots(self.pools.join(visited_df, "node"), "node", components_df)
        )
        members_df = members_df.withColumn("leads", F.lit(True))
        layouts_df = self._layouts(members_df)
        components_df = self._extended(
            components_df, members_df, layouts_df.where("stray_blocks = 1")
        )
        skewed_pools_df = layouts_df.where("stray_blocks > 1").select("pool")
        if skewed_pools_df.isEmpty():
            return components_df
        candidates_df = self._linkable(
            look_up(
                members_df, skewed_pools_df, ["pool"], "left_semi", spread_by="node"
            ),
            components_df,
        )
        return self._extended(
            components_df, candidates_df, self._layouts(candidates_df)
        )


def find_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Two rows match if the Jaccard similarity of their `width`-word shingle sets is at least `threshold`. Text is split
    on ASCII whitespace, A-Z is lowercased, and shingles are compared by their 64-bit hashes. Every match is verified
    on the full shingle sets, regardless of text length. A pair exactly at the threshold is missed with probability at
    most `miss_probability`, and more similar pairs far less often. `component_id` is the minimum `doc_id` in the
    connected component, and rows with that id are marked as `kept`.

    A text with fewer than `width` words is a single shingle. A null or blank text has no shingles, matches nothing and
    is kept. Rows that share an id are each evaluated on their own text, and duplicate input rows produce duplicate
    output rows. A row with a null id is matched like any other, but is kept only if every id in its component is null,
    in which case `component_id` is also null. Empty input returns no rows, and other columns are ignored.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    scheme = LshScheme.design(threshold, miss_probability)
    docs_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "concat_ws(':', doc_id, xxhash64(text)) AS row_key",
        "text",
    )
    with open_corpus_steps(docs_df, "minhash") as steps:
        # Materialize the generated node ids immediately, so recomputation after executor loss cannot change them.
        signatures_df = steps.table(
            _compute_signatures(docs_df, width, scheme).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        nodes_df = steps.table(
            first_per_group(signatures_df.where("n_shingles > 0"), ["digest"], "node")
        )
        components_df = _CandidateVerifier(
            docs_df, nodes_df, width, scheme, block_weight, steps
        ).components()
        digest_roots_df = with_roots(
            nodes_df.select("digest", "node"), "node", components_df
        ).drop("node")
        doc_roots_df = steps.table(
            signatures_df.join(digest_roots_df, "digest", "left").selectExpr(
                "doc_id", "n_shingles", "coalesce(root, node) AS root"
            )
        )
        clustered_df = with_group_aggregates(
            doc_roots_df, ["root"], F.min("doc_id").alias("component_id")
        )
        kept_expr = "doc_id <=> component_id AS kept"
        return steps.result(
            clustered_df.selectExpr("doc_id", "n_shingles", "component_id", kept_expr)
        )
