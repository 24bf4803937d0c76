"""Connected components of a graph of any size, using only DataFrame operations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). No step collects a node's neighbours, so a hub with a third of all edges needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.frames import with_group_aggregates
from bourselake.storage.scratch import StepMaterializer


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.where("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], F.min("other").alias("least")
    )
    return neighbours.where("other > node").selectExpr(
        "other AS node", "least(least, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["node"], F.min("root").alias("least")
    )
    return smaller_neighbours.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def connected_components(edge_list: DataFrame, steps: StepMaterializer) -> DataFrame:
    """Return each `node` and its `root`, the minimum node in its component, given a two-column edge list.

    Roots and isolated nodes have no rows of their own.
    """
    endpoints = edge_list.toDF("one", "other").where("one <> other")
    edges = steps.table(
        endpoints.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = steps.table(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the component `root` of each node in `node_col`, defaulting to the node itself."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", F.coalesce("root", node_col))
