"""Deduplicate re-downloaded files by keeping the latest version, where each download has its own ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.numbers import sum_volume_as_bigint
from bourselake.functions.sql import exprs
from bourselake.operators.columns import union_by_name
from bourselake.operators.ranking import first_per_group
from bourselake.plans.ingest.daily import (
    DAILY_TABLES,
    FEEDS,
    OUTCOME_TABLES,
    get_file_row_counts,
    ingest_new_files,
)
from bourselake.plans.landing.catalog import NAME_COLUMNS, with_catalog_columns
from bourselake.plans.landing.feed import FILE_COLUMNS, Feed, Landing, get_feed_tables
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load, Snapshot, Table

NAME = ("exchange_id", "file_name")

DOWNLOADS = Table(
    "downloads",
    {**FILE_COLUMNS, "file_name": "string", "arrived_at": "timestamp_ntz"},
    key=("file_id",),
)


def strip_copy_suffixes(landing: Landing) -> Landing:
    """Normalize file names from `NAME (N).EXT`, as browsers save repeated downloads, to `NAME.EXT`."""
    name = F.regexp_replace("file_name", r" \([0-9]+\)(?=\.[^.]*\z)", "")
    return landing._replace(
        files=with_catalog_columns(
            landing.files.drop(*NAME_COLUMNS).withColumn("file_name", name)
        )
    )


def get_first_downloads(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the earliest download per exchange and file name."""
    return first_per_group(files, NAME, "arrived_at, file_id").select("file_id")


def _get_latest_downloads(snapshot: Snapshot) -> DataFrame:
    return first_per_group(
        snapshot.read(DOWNLOADS), NAME, "arrived_at DESC, file_id DESC"
    ).select("file_date", "file_id")


def merge_downloads(
    load: Load,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    retry_rejected: bool = False,
) -> None:
    """Ingest files, keeping only the latest download's rows per exchange and file name, even if it is invalid.

    The merge is idempotent and accepts downloads in any order. Superseded downloads are not read.
    """
    previous = _get_latest_downloads(load) if load.has(DOWNLOADS) else None
    load.upsert(DOWNLOADS, landing.of(feeds).files)
    current = materialize(_get_latest_downloads(load))
    if previous is not None:
        superseded = materialize(previous.join(current, "file_id", "left_anti"))
        load.delete_from((*get_feed_tables(feeds), *OUTCOME_TABLES), superseded)
    latest_landing = landing._replace(
        files=landing.files.join(current.select("file_id"), "file_id", "left_semi")
    )
    ingest_new_files(load, latest_landing, feeds, retry_rejected)


def compute_file_totals(snapshot: Snapshot) -> DataFrame:
    """Return the stored row count and total traded shares (`quantity`) per ingested file and feed table."""
    dfs = [get_file_row_counts(snapshot).select("file_id", "table_name")]
    for table in DAILY_TABLES:
        shares_expr = next(
            (column for column in ("volume", "turnover") if column in table.columns),
            "bigint(NULL)",
        )
        name_expr = f"'{table.name}' AS table_name"
        dfs.append(
            snapshot.read(table).selectExpr(
                "file_id", name_expr, f"{shares_expr} AS shares", "true AS is_row"
            )
        )
    return (
        union_by_name(*dfs)
        .groupBy("file_id", "table_name")
        .agg(
            *exprs(
                "count(is_row) AS row_count",
                f"{sum_volume_as_bigint('shares')} AS quantity",
            )
        )
    )


def summarize_downloads(snapshot: Snapshot) -> DataFrame:
    """Count downloads, stored rows and traded shares per file name and table, across all versions of the file."""
    downloads = snapshot.read(DOWNLOADS)
    download_stats = downloads.groupBy(*NAME).agg(
        *exprs(
            "max(struct(arrived_at, file_id)).file_id AS file_id",
            "count(*) AS download_count",
        )
    )
    return (
        compute_file_totals(snapshot)
        .join(downloads, "file_id")
        .groupBy(*NAME, "table_name")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                f"{sum_volume_as_bigint('quantity')} AS quantity",
            )
        )
        .join(download_stats, list(NAME))
        .selectExpr(
            "exchange_id",
            "file_name AS download_name",
            "table_name",
            "file_id",
            "download_count",
            "row_count",
            "quantity",
        )
    )
