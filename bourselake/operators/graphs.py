"""Graph algorithms that run on many small graphs in parallel.

Spark aggregates the edges and processes each graph in a single task, so these operators are intended for graphs
whose nodes come from a small, fixed set, such as three-digit member codes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def _edge_indices(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert the adjacency lists in `neighbours` to the source and target row indices of each edge."""
    neighbours = nodes["neighbours"].combine_chunks()
    targets = pc.index_in(
        neighbours.flatten(), value_set=nodes["node"].combine_chunks()
    )
    return neighbours.value_parent_indices().to_numpy(), targets.to_numpy()


def page_rank(
    nodes: DataFrame, graph_keys: Sequence[str], damping: float, iterations: int
) -> DataFrame:
    """Add each node's weighted PageRank as `score`.

    `nodes` has one row per `node` of each graph, with the parallel arrays `neighbours` and `weights`. A dangling
    node, whose weights sum to zero, distributes its score uniformly across its graph.
    """

    def compute_scores(table):
        sources, targets = _edge_indices(table)
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        n_nodes = table.num_rows
        out_weights = np.bincount(sources, weights, n_nodes)
        dangling = out_weights == 0
        transition_probs = weights / np.where(dangling, 1.0, out_weights)[sources]
        scores = np.full(n_nodes, 1 / n_nodes)
        for _ in range(iterations):
            incoming = (
                np.bincount(targets, scores[sources] * transition_probs, n_nodes)
                + scores[dangling].sum() / n_nodes
            )
            scores = (1 - damping) / n_nodes + damping * incoming
        return table.drop_columns(["neighbours", "weights"]).append_column(
            "score", pa.array(scores)
        )

    schema = StructType(
        [
            *nodes.drop("neighbours", "weights").schema,
            StructField("score", DoubleType()),
        ]
    )
    return nodes.groupBy(*graph_keys).applyInArrow(compute_scores, schema)


def connected_components(nodes: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Add `component`, the smallest node reachable by a path of any length, and `component_size`.

    `nodes` has one row per `node` of each graph; every edge must appear in the `neighbours` of both endpoints.
    """

    def label_components(table):
        table = table.sort_by("node")
        sources, targets = _edge_indices(table)
        labels = np.arange(table.num_rows)
        while (labels[sources] != labels[targets]).any():
            np.minimum.at(labels, sources, labels[targets])
            labels = labels[labels]
        return (
            table.drop_columns(["neighbours"])
            .append_column("component", table["node"].take(labels))
            .append_column(
                "component_size", pa.array(np.bincount(labels)[labels], pa.int32())
            )
        )

    new_fields = [
        StructField("component", nodes.schema["node"].dataType),
        StructField("component_size", IntegerType()),
    ]
    return nodes.groupBy(*graph_keys).applyInArrow(
        label_components, StructType([*nodes.drop("neighbours").schema, *new_fields])
    )
