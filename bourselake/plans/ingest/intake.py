"""Stage files from the download directories in the warehouse, where the daily ingest reads them.

The catalog holds one metadata row per file. Content is stored separately, partitioned by date: CSV files and the
archives' closing lists as blocks of numbered lines, and workbooks and reports as pages and cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs
from bourselake.operators.columns import union_by_name
from bourselake.plans.landing.catalog import with_catalog_columns
from bourselake.plans.landing.feed import FILE_COLUMNS, Landing
from bourselake.plans.quotes.summary import SummaryLayout
from bourselake.session import run_concurrently
from bourselake.sources.archives import read_member_blocks
from bourselake.sources.byte_ranges import BLOCK_COLUMNS, text_blocks
from bourselake.sources.documents import (
    DOC_GRID,
    DOC_META,
    DOC_PAGES,
    Decoder,
    decode_by_extension,
    store_documents,
)
from bourselake.sources.downloads import filter_new_or_changed
from bourselake.sources.listing import OPENING_BYTES, repartition_by_size, with_content
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load, Snapshot, Table

LANDING_FILES = Table(
    "landing_files",
    {
        **FILE_COLUMNS,
        "file_name": "string",
        "feed": "string",
        "arrived_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "creation_date_raw": "string",
    },
    partition_by=("file_date",),
    cluster_by=("file_date",),
)
_BLOCK_LOCATION_COLUMNS = ("feed", "file_date", "file_id")
TEXT_BLOCKS = Table(
    "text_blocks",
    {"feed": "string", "file_date": "date", "file_id": "bigint", **BLOCK_COLUMNS},
    partition_by=("feed", "file_date"),
    cluster_by=("feed", "file_date"),
)

_IS_DOCUMENT = "feed IN ('report', 'open_interest', 'index_weights')"

# A backlog is committed in batches of about this size, to bound each load's shuffles and the work lost on interruption.
PORTION_BYTES = 256 << 30

# Undated files sort first.
_DAY_NUMBER = f"coalesce(unix_date(file_date), {-(2**31)})"


def split_backlog_into_batches(
    snapshot: Snapshot, listing: DataFrame, portion_bytes: int = PORTION_BYTES
) -> list[DataFrame]:
    """Split the listing's new or changed files into batches of consecutive file dates, oldest first.

    A date never spans batches, so its partitions are written once. A batch exceeds `portion_bytes` only if it holds a
    single date. Only per-date size totals are collected to the driver, never individual files.
    """
    pending = with_catalog_columns(
        filter_new_or_changed(listing, snapshot.read(LANDING_FILES))
    )
    pending = materialize(pending.selectExpr(*listing.columns, f"{_DAY_NUMBER} AS day"))
    batches, remaining_bytes = [], 0
    for day, day_bytes in sorted(
        pending.groupBy("day")
        .agg(*exprs(f"sum(size_bytes + {OPENING_BYTES})"))
        .collect()
    ):
        if day_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = portion_bytes
        batches[-1].append(day)
        remaining_bytes -= day_bytes
    return [
        pending.where(f"day >= {days[0]} AND day <= {days[-1]}").drop("day")
        for days in batches
    ]


def ingest_new_downloads(
    load: Load,
    listing: DataFrame,
    decoder: Decoder = decode_by_extension,
    retry_failed: bool = False,
    member: str = SummaryLayout().member,
) -> DataFrame:
    """Catalog the listing's new or changed files, store their content, and return them.

    A file overwritten since it was ingested replaces its previous version. Only new files of a known feed are
    opened, and the source directories are not modified. CSV files and archives, of which only `member` is read, may
    be of any size; a document must fit in a single task. With `retry_failed`, documents that previously failed to
    decode are treated as new.
    """
    processed_files = catalog = load.read(LANDING_FILES)
    if retry_failed:
        processed_files = catalog.join(
            load.read(DOC_META).where("error IS NOT NULL"), "file_id", "left_anti"
        )
    new_files = with_catalog_columns(
        materialize(filter_new_or_changed(listing, processed_files))
    )
    replaced = materialize(
        new_files.join(catalog, "file_id", "left_semi").select(*_BLOCK_LOCATION_COLUMNS)
    )

    def store_text_blocks() -> None:
        files = new_files.select(*_BLOCK_LOCATION_COLUMNS, "location", "size_bytes")
        closing_lists = read_member_blocks(
            repartition_by_size(files.where("feed = 'market_summary'")), member
        )
        load.delete(TEXT_BLOCKS, replaced)
        load.append(
            TEXT_BLOCKS,
            union_by_name(
                closing_lists, text_blocks(files.where("feed = 'off_market'"))
            ),
        )

    def store_documents_and_catalog() -> None:
        store_documents(
            load,
            with_content(new_files.where(_IS_DOCUMENT)),
            decoder,
            replaced.where(_IS_DOCUMENT),
        )
        load.delete(LANDING_FILES, replaced)
        load.append(
            LANDING_FILES,
            new_files.join(load.offered(DOC_META).drop("file_date"), "file_id", "left"),
        )

    run_concurrently(load.spark, store_text_blocks, store_documents_and_catalog)
    return new_files


def read_stored_landing(snapshot: Snapshot) -> Landing:
    """Return all staged files; use `Landing.on_dates` to prune the scans to specific dates."""
    contents = (
        snapshot.read_prunable(table).drop("file_date")
        for table in (DOC_PAGES, DOC_GRID, TEXT_BLOCKS)
    )
    return Landing(snapshot.read_prunable(LANDING_FILES), *contents)
