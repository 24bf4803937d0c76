"""Exact nearest neighbours by correlation, without materializing all pairs in a group.

Each group is hash-partitioned into blocks with a bounded number of series. A task correlates a pair of blocks (a tile)
using a few matrix products and emits only each series' local top-k peers. These are then reduced to the global top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs
from bourselake.operators.ranking import top_n_per_group

SERIES_PER_BLOCK = 1024

# Correlations that agree to this many decimals are tied.
_RANK_DECIMALS = 9
# A variance below this fraction of the sum of squares is floating-point cancellation noise, so the series is treated
# as constant on the shared days.
_VARIANCE_TOLERANCE = 1e-12
_CANDIDATE_SCHEMA = (
    "group_id bigint, id bigint, peer_id bigint, shared bigint, correlation double"
)


def _to_matrix(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day matrix of median-centred values (0 where missing) and a 0/1 presence mask."""
    days, values = (tile[name].combine_chunks() for name in ("days", "values"))
    unique_days, columns = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((tile.num_rows, len(unique_days)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), columns] = (
        values.flatten().to_numpy()
    )
    mask = ~np.isnan(matrix)
    return np.where(
        mask, matrix - np.nanmedian(matrix, axis=1, keepdims=True), 0.0
    ), mask.astype(float)


def _correlate(
    x: np.ndarray,
    mask_x: np.ndarray,
    y: np.ndarray,
    mask_y: np.ndarray,
    min_shared: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared-day count and the Pearson correlation over those days for each row of x with each row of y."""
    shared = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / shared
        sq_dev_y = sum_sq_y - sum_y**2 / shared
        pearson = (x @ y.T - sum_x * sum_y / shared) / np.sqrt(sq_dev_x * sq_dev_y)
    valid = (
        (shared >= min_shared)
        & (sq_dev_x > _VARIANCE_TOLERANCE * sum_sq_x)
        & (sq_dev_y > _VARIANCE_TOLERANCE * sum_sq_y)
    )
    return shared, np.where(valid, np.clip(pearson, -1.0, 1.0), np.nan)


def _top_k_per_row(
    group_id: int,
    ids: np.ndarray,
    peer_ids: np.ndarray,
    shared: np.ndarray,
    pearson: np.ndarray,
    count: int,
) -> pa.Table:
    """Select each row's top `count` columns; `peer_ids` is sorted ascending, so the stable sort breaks ties by id."""
    top_indices = np.argsort(-np.round(pearson, _RANK_DECIMALS), axis=1, kind="stable")[
        :, :count
    ]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(pearson, top_indices, axis=1))
    )
    columns = top_indices[rows, ranks]
    return pa.table(
        {
            "group_id": np.full(len(rows), group_id, np.int64),
            "id": ids[rows],
            "peer_id": peer_ids[columns],
            "shared": shared[rows, columns].astype(np.int64),
            "correlation": pearson[rows, columns],
        }
    )


def _top_k_per_tile(tile: pa.Table, count: int, min_shared: int) -> pa.Table:
    """For each series in a pair of blocks, find its most correlated peers in the other block."""
    tile = tile.sort_by("id")
    group_id, low_block, high_block = (
        tile[name][0].as_py() for name in ("group_id", "low_block", "high_block")
    )
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    in_low = blocks == low_block
    in_high = blocks == high_block
    values, mask = _to_matrix(tile)
    shared, pearson = _correlate(
        values[in_low], mask[in_low], values[in_high], mask[in_high], min_shared
    )
    if low_block == high_block:
        pearson = (pearson + pearson.T) / 2
        np.fill_diagonal(pearson, np.nan)
        return _top_k_per_row(group_id, ids, ids, shared, pearson, count)
    return pa.concat_tables(
        [
            _top_k_per_row(group_id, ids[in_low], ids[in_high], shared, pearson, count),
            _top_k_per_row(
                group_id, ids[in_high], ids[in_low], shared.T, pearson.T, count
            ),
        ]
    )


def find_most_correlated(
    points: DataFrame,
    members: DataFrame,
    count: int,
    min_shared: int,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Find the `count` most correlated peers of each series within its group.

    `points(id, day, value)` holds one value per series and date; `members(id, group_id)` maps each series to a
    group. A pair qualifies if it shares at least `min_shared` days and neither series is constant on them. The result
    has columns `group_id, id, peer_id, shared, correlation, peer_rank`; ties are broken by ascending `peer_id`.
    """
    block_counts = members.groupBy("group_id").agg(
        *exprs(f"ceil(count(*) / {series_per_block}) AS blocks")
    )
    tiles = (
        points.groupBy("id")
        .agg(*exprs("collect_list(struct(unix_date(day) AS day, value)) AS points"))
        .where(f"size(points) >= {min_shared}")
        .selectExpr("id", "points.day AS days", "points.value AS values")
        .join(members.join(block_counts, "group_id"), "id")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            "group_id",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block",
            "id",
            "days",
            "values",
        )
    )
    candidates = tiles.groupBy("group_id", "low_block", "high_block").applyInArrow(
        lambda tile: _top_k_per_tile(tile, count, min_shared), _CANDIDATE_SCHEMA
    )
    return top_n_per_group(
        candidates,
        ["id"],
        f"round(correlation, {_RANK_DECIMALS}) DESC, peer_id",
        count,
        "peer_rank",
    )
