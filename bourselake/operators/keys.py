"""Surrogate key generation and foreign key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.sql import exprs, comma_join, over
from bourselake.operators.joins import look_up

# New ids are generated in this many interleaved sequences to avoid numbering all rows in a single task.
NUM_ID_BUCKETS = 64


def get_latest_ids(
    dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the maximum id for each key of a dimension, so that a lookup never duplicates fact rows."""
    return dimension.groupBy(*exprs(*keys)).agg(F.max(id_column).alias(id_column))


def assign_surrogate_keys(
    df: DataFrame, keys: Sequence[str], existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign each row a unique id greater than every id in `existing`; rows must be unique on `keys`.

    The ids may have gaps. They depend only on the keys and the existing ids, so they are stable across task retries.
    """
    max_id = existing.selectExpr(f"coalesce(max({id_column}), 0)").scalar()
    offset = F.expr(
        f"(row_number() {over(['_lane'], comma_join(keys))} - 1L) * {NUM_ID_BUCKETS} + _lane + 1"
    )
    return (
        df.selectExpr(
            "*", f"pmod(xxhash64({comma_join(keys)}), {NUM_ID_BUCKETS}) AS _lane"
        )
        .withColumn(id_column, max_id + offset)
        .drop("_lane")
    )


def check_foreign_key(
    children: DataFrame, foreign_key: str, parents: DataFrame, error_column: str
) -> DataFrame:
    """Validate a foreign key against `parents(parent_id, accepted)` and record violations in `error_column`.

    The value is `null_parent`, `unknown_parent`, `rejected_parent`, or null for a valid row.
    """
    parent_keys = parents.selectExpr(
        f"parent_id AS {foreign_key}", "accepted AS _accepted"
    )
    return look_up(
        children, parent_keys, [foreign_key], "left", spread_by="*"
    ).selectExpr(
        *children.columns,
        f"""CASE WHEN {foreign_key} IS NULL THEN 'null_parent'
                 WHEN _accepted IS NULL THEN 'unknown_parent'
                 WHEN NOT _accepted THEN 'rejected_parent' END AS {error_column}""",
    )
