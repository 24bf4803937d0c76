"""Get-or-create for dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bourselake.operators.columns import no_rows, union_by_name
from bourselake.operators.keys import assign_surrogate_keys
from bourselake.storage.warehouse import Load, Snapshot, Table


def read_dimension(snapshot: Snapshot, table: Table, seed_df: DataFrame) -> DataFrame:
    """Read a dimension table, falling back to `seed_df` if it is not in the warehouse yet."""
    return snapshot.read(table) if snapshot.has(table) else seed_df


def extend_dimension(
    load: Load,
    table: Table,
    seed_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: Sequence[str],
    reserved: DataFrame | None = None,
) -> None:
    """Insert incoming rows missing from a dimension, with new surrogate keys; existing rows are never updated.

    `natural_key` holds the expressions that compute an existing row's key, aliased to match the key columns of
    `incoming_df`, which must have one row per key. `table.key` is the surrogate key; new ids are greater than all
    existing and `reserved` ids. A new table is initialized from `seed_df`. Missing columns are filled with nulls.
    """
    (id_column,) = table.key
    existing_df = read_dimension(load, table, seed_df)
    existing_keys = existing_df.selectExpr(*natural_key)
    join_keys = existing_keys.columns
    used_ids = existing_df if reserved is None else union_by_name(existing_df, reserved)
    new_df = assign_surrogate_keys(
        incoming_df.join(existing_keys, join_keys, "left_anti"),
        join_keys,
        used_ids,
        id_column,
    )
    empty_df = no_rows(load.spark, table.columns)
    if not load.has(table):
        load.append(table, union_by_name(empty_df, seed_df, new_df))
    elif not new_df.isEmpty():
        load.append(table, union_by_name(empty_df, new_df))
