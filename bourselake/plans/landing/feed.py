"""Shared types and helpers for the five daily feed readers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.sql import null_safe_isin, literal
from bourselake.operators.columns import union_by_name
from bourselake.operators.joins import look_up
from bourselake.plans.landing.catalog import read_catalog
from bourselake.session import run_concurrently
from bourselake.sources.tables import read_tables
from bourselake.storage.warehouse import Load, Snapshot, Table, Warehouse, on_dates

FILE_COLUMNS = {"file_id": "bigint", "exchange_id": "bigint", "file_date": "date"}


def define_daily_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a table with source file columns, partitioned by `file_date`, which is the unit of reloading."""
    return Table(
        name,
        {**columns, **FILE_COLUMNS},
        partition_by=("file_date",),
        cluster_by=("file_date",),
    )


# Input rejected by a reader: a single line or, when `line_no` is null, all or part of a file.
FEED_ERRORS = define_daily_table(
    "feed_faults", {"reason": "string", "line_no": "int", "line": "string"}
)


class Landing(NamedTuple):
    """Catalogued files, with the page text and table cells extracted from workbooks and reports.

    The content of other files is either in `file_bytes` or, as text, in `blocks`, which supports files of any size.
    """

    files: DataFrame
    pages: DataFrame
    grid: DataFrame
    blocks: DataFrame | None = None

    @property
    def contents(self) -> DataFrame:
        """Return the input for text readers: files with their bytes, or text blocks joined to their file metadata."""
        if self.blocks is None:
            return self.files
        files = self.files.select(*FILE_COLUMNS, "feed", "arrived_at")
        return look_up(
            self.blocks, files, ["file_id", "feed"], "inner", spread_by="first_line"
        )

    def on_dates(self, dates: DataFrame) -> Landing:
        """Prune every scan to the `file_date` partitions in `dates`, without collecting the dates to the driver."""
        return Landing(
            *(on_dates(df, dates.select("file_date")) for df in self if df is not None)
        )

    def where(self, condition: str) -> Landing:
        """Filter the files by a SQL condition."""
        return self._replace(files=self.files.where(condition))

    def of(self, feeds: Sequence[Feed]) -> Landing:
        """Filter to the files that belong to any of the given feeds."""
        return self.where(null_safe_isin("feed", [feed.name for feed in feeds]))


class Feed(NamedTuple):
    """A feed's catalog name, its target tables, and the function that appends its files' rows.

    `preview` is a dry run: it returns the rows and errors that `store` would append, each with its `table_name`.
    """

    name: str
    tables: tuple[Table, ...]
    store: Callable[[Load, Landing], None]
    preview: Callable[[Landing], DataFrame]
    side_tables: tuple[Table, ...] = ()


def read_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read the source tables `landing_files`, `doc_pages` and `doc_grid`."""
    return Landing(
        read_catalog(spark, data_dir),
        *read_tables(spark, data_dir, "doc_pages", "doc_grid"),
    )


def build_file_errors(files: DataFrame, reason: str) -> DataFrame:
    """Return one `FEED_ERRORS` row per file with the given reason."""
    return files.selectExpr(
        *FILE_COLUMNS,
        f"{literal(reason)} AS reason",
        "int(NULL) AS line_no",
        "string(NULL) AS line",
    )


def build_date_errors(field_orders: DataFrame) -> DataFrame:
    """Return a `FEED_ERRORS` row for each file whose date field order is ambiguous or could not be inferred."""
    return union_by_name(
        build_file_errors(field_orders.where("ambiguous"), "ambiguous_dates"),
        build_file_errors(
            field_orders.where("field_order IS NULL"), "no_readable_date"
        ),
    )


def with_table_names(rows_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the rows of several tables, tagging each row with its `table_name`."""
    tagged_dfs = (
        df.selectExpr("*", f"{literal(table.name)} AS table_name")
        for table, df in rows_by_table.items()
    )
    return union_by_name(*tagged_dfs)


def define_single_table_feed(
    name: str, table: Table, reader: Callable[[Landing], Mapping[Table, DataFrame]]
) -> Feed:
    """Define a single-table feed from a reader that returns the table's rows and the feed's errors."""
    return Feed(
        name,
        (table,),
        store=lambda load, landing: load.append_each(reader(landing)),
        preview=lambda landing: with_table_names(reader(landing)),
    )


def get_feed_tables(feeds: Sequence[Feed]) -> list[Table]:
    """Return every table that the given feeds write to."""
    return [
        FEED_ERRORS,
        *(table for feed in feeds for table in (*feed.tables, *feed.side_tables)),
    ]


def replace_files(load: Load, landing: Landing, feeds: Sequence[Feed]) -> None:
    """Load the given feeds concurrently, replacing any rows previously loaded from the same files."""
    load.delete_from(
        get_feed_tables(feeds), landing.of(feeds).files.select("file_date", "file_id")
    )
    run_concurrently(
        load.spark, *(partial(feed.store, load, landing) for feed in feeds)
    )


def load_feed(warehouse: Warehouse, landing: Landing, feed: Feed) -> Snapshot:
    """Load one feed's files atomically and return the resulting snapshot."""
    with warehouse.load() as load:
        replace_files(load, landing, [feed])
    return load
