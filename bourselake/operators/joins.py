"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from bourselake.storage.scratch import materialize

# Parquet expands severalfold in memory, but a table of this size still fits easily on every executor.
SMALL_TABLE_BYTES = 16 << 20

# Number of salt buckets per key; adaptive query execution further splits any partition that is still too large.
SALT_BUCKETS = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its file sizes, without running a job.

    If Spark has no statistics, as for a database table, the estimate is very large.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small; a larger one uses a shuffle join.

    Intended for reference tables that do not grow with the data and have so few keys that all would be hot in a shuffle.
    """
    return (
        lookup.hint("broadcast")
        if estimate_size_bytes(lookup) <= SMALL_TABLE_BYTES
        else lookup
    )


def look_up(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join rows to a much smaller table that grows with the data, using an inner, left, semi or anti join.

    If the lookup is within Spark's auto-broadcast threshold, this is a plain join. Otherwise, the rows are salted
    with a hash of the `spread_by` expression, and the lookup is replicated for every salt bucket.
    """
    if (
        estimate_size_bytes(lookup)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return rows.join(lookup, list(keys), how)
    salt = f"_salt_{uuid4().hex[:8]}"
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {SALT_BUCKETS}) AS {salt}")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS {salt}"
    )
    return salted.join(replicated, [*keys, salt], how).drop(salt)


def left_join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join rows to an aggregate, materializing it first because Spark cannot estimate its size in advance."""
    materialized = materialize(aggregate)
    if estimate_size_bytes(materialized) <= SMALL_TABLE_BYTES:
        return rows.join(materialized.hint("broadcast"), list(keys), "left")
    return look_up(rows, materialized, keys, "left", spread_by)
