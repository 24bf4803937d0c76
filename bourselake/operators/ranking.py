"""Top-N selection and duplicate detection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs, comma_join, over
from bourselake.operators.joins import look_up


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_column: str
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, numbered from 1 in `rank_column`.

    Spark also applies the limit map-side, so a hot key sends at most `n` rows per task into the shuffle.
    """
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {rank_column}"
    ).where(f"{rank_column} <= {n}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each group's entire first row by `order_by`, including any null values."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def find_duplicates_with_original(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with duplicate `keys`, adding each group's minimum `order_by` tuple as `original`.

    Uses an aggregate and a join instead of a window, so that a very large group of duplicates can be split across tasks.
    """
    originals = (
        df.groupBy(*keys)
        .agg(
            *exprs(
                f"min(struct({comma_join(order_by)})) AS original", "count(*) AS copies"
            )
        )
        .where("copies > 1")
        .drop("copies")
    )
    return look_up(df, originals, keys, "inner", spread_by=comma_join(order_by))
