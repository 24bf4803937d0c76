"""Shuffles that scale the partition count with the data to keep partition sizes bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# A task can run several sorts of this many narrow rows within a few hundred megabytes.
ROWS_PER_TASK = 500_000


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition by `keys` into at least `min_partitions` partitions.

    Without an explicit count, Spark coalesces partitions that have few rows but many files.
    """
    return rows.repartition(
        max(
            min_partitions,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *keys,
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Repartition up to `max_rows` rows by `keys`, with at most about `ROWS_PER_TASK` per partition.

    Assumes that each key has few rows. Spark sizes partitions by compressed bytes, a poor proxy for the memory that
    narrow rows use. Windows and aggregates over the same keys reuse this shuffle. Input that fits in one task is
    returned unchanged.
    """
    if max_rows <= ROWS_PER_TASK:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(max_rows / (n_cores * ROWS_PER_TASK)), *keys
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that are mostly distinct. The input is counted first, so it should be materialized.

    A plain `distinct` holds every row of an input split in a hash table, and a split can contain very many narrow rows.
    """
    # Partitioning by the columns themselves would trigger a second shuffle if one of them is constant.
    hashed = rows.selectExpr("*", "hash(*) AS _hash")
    return (
        repartition_by_row_count(hashed, ["_hash"], rows.count())
        .distinct()
        .drop("_hash")
    )
