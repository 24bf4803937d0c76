"""Clean and reshape ragged tables extracted from document pages, across any number of documents.

A grid has one row per table row: `file_id`, `page_no`, `table_no`, `row_no` and the array `cells`. Every window here
is partitioned by page and sorted in reading order, so chained operators share one shuffle and one sort, and a long
document is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.cells import transform_cells, drop_first_cell
from bourselake.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over,
)


def _page_window(frame: str = "") -> str:
    return over(["file_id", "page_no"], "table_no, row_no", frame)


def _filter_by_window(grid: DataFrame, window_condition: str) -> DataFrame:
    return (
        grid.selectExpr("*", f"{window_condition} AS _keep")
        .where("_keep")
        .drop("_keep")
    )


def compact_cells(grid: DataFrame) -> DataFrame:
    """Remove the null cells produced by merged cells, shifting the rest left; empty strings are preserved."""
    return grid.withColumn("cells", F.array_compact("cells"))


def clean_cells(grid: DataFrame, clean: Callable[[str], str]) -> DataFrame:
    """Apply a text function to every cell."""
    return grid.withColumn("cells", F.expr(transform_cells("cells", clean)))


def drop_first_column(grid: DataFrame) -> DataFrame:
    """Remove the serial-number column."""
    return grid.withColumn("cells", F.expr(drop_first_cell("cells")))


def rows_from(grid: DataFrame, marker: str) -> DataFrame:
    """Keep each page's rows from the first match of the `marker` predicate onward, or none if there is no match."""
    return _filter_by_window(
        grid, f"count_if({marker}) {_page_window(CUMULATIVE_FRAME)} > 0"
    )


def rows_until(grid: DataFrame, marker: str, inclusive: bool = False) -> DataFrame:
    """Keep each page's rows up to the first match of the `marker` predicate, or all if there is no match."""
    return _filter_by_window(
        grid,
        f"count_if({marker}) {_page_window(PRECEDING_FRAME if inclusive else CUMULATIVE_FRAME)} = 0",
    )


def complete_rows(grid: DataFrame) -> DataFrame:
    """Keep the rows that have as many cells as the widest row on their page and no null cells."""
    return _filter_by_window(
        grid,
        f"size(array_compact(cells)) = max(size(cells)) {_page_window(UNBOUNDED_FRAME)}",
    )


def promote_header(grid: DataFrame) -> DataFrame:
    """Move each page's first row into a `header` column on the page's remaining rows."""
    with_header = grid.selectExpr(
        "*", f"first(cells) {_page_window(CUMULATIVE_FRAME)} AS header"
    )
    return _filter_by_window(with_header, f"row_number() {_page_window()} > 1")
