"""Range partitioning of integer keys, with bounds derived from the key distribution.

A range is identified by its lower bound. Bounds are only ever added, and only within oversized ranges, so data stored
in the other ranges never moves.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from bourselake.functions.sql import null_safe_isin, comma_join

# Lower bound of the first range, implicitly included in every set of bounds.
MIN_KEY = -(2**63)

# The driver tracks every range, so beyond this many full ranges their size grows instead of their number.
MOST_RANGES = 4096

# Target fill ratio after a split, which leaves room for future keys.
_FILL_FACTOR = 0.75

_KEYS_PER_TASK = 1_000_000


def range_lower_bound_expr(key: str, bounds: Collection[int]) -> str:
    """Return a SQL expression that binary-searches for the greatest bound less than or equal to `key`."""
    sorted_bounds = sorted({MIN_KEY, *bounds})
    bounds_array = f"array({comma_join(f'{bound}L' for bound in sorted_bounds)})"
    steps = f"array({comma_join(str(1 << power) for power in reversed(range(len(sorted_bounds).bit_length())))})"
    return f"{bounds_array}[aggregate({steps}, 0, (at, step) -> IF(get({bounds_array}, at + step) <= {key}, at + step, at))]"


def compute_range_splits(
    keys: DataFrame, sizes: Mapping[int, int], max_keys: int
) -> dict[int, int]:
    """Return the new bounds needed to limit ranges to `max_keys` keys, each mapped to the range it splits.

    `keys` is a single column of distinct keys, and `sizes` maps each range to its key count. Keys in oversized ranges
    are sorted in parallel, and each partition picks every nth key as a split point, so no task has to number them all.
    """
    max_keys = max(max_keys, sum(sizes.values()) // MOST_RANGES)
    oversized = [bound for bound, size in sizes.items() if size > max_keys]
    if not oversized:
        return {}
    with_bounds = keys.toDF("key").selectExpr(
        "key", f"{range_lower_bound_expr('key', sizes)} AS bound"
    )
    n_partitions = sum(sizes[bound] for bound in oversized) // _KEYS_PER_TASK + 1
    sorted_keys = (
        with_bounds.where(null_safe_isin("bound", oversized))
        .repartitionByRange(n_partitions, "key")
        .sortWithinPartitions("key")
    )
    numbered = sorted_keys.selectExpr(
        "*", f"monotonically_increasing_id() % {2**33} AS place_in_task"
    )
    split_points = numbered.where(
        f"place_in_task % {max(int(max_keys * _FILL_FACTOR), 1)} = 0"
    )
    return dict(split_points.select("key", "bound").collect())
