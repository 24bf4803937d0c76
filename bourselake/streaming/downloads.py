"""Streaming daily ingestion directly from the download folders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs, literal
from bourselake.plans.ingest.daily import FEEDS, ingest_new_files
from bourselake.plans.ingest.intake import (
    PORTION_BYTES,
    split_backlog_into_batches,
    read_stored_landing,
    ingest_new_downloads,
)
from bourselake.plans.ingest.redownloads import compute_file_totals
from bourselake.plans.landing.feed import FILE_COLUMNS, Feed
from bourselake.plans.quotes.summary import SummaryLayout
from bourselake.sources.documents import Decoder, decode_by_extension
from bourselake.sources.download_stream import stream_downloads
from bourselake.storage.warehouse import Load, Snapshot, Table, Warehouse
from bourselake.streaming.runner import run_until_idle

DOWNLOAD_RUNS = Table("download_runs", {"run_no": "int", "started_at": "timestamp_ntz"})
INGESTED_FILES = Table(
    "taken_files",
    {
        "run_no": "int",
        **FILE_COLUMNS,
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "size_bytes": "bigint",
    },
)


def _begin_run(warehouse: Warehouse) -> int:
    with warehouse.load() as load:
        run_no = load.read(DOWNLOAD_RUNS).count() + 1
        now = datetime.now(UTC).replace(tzinfo=None)
        load.append(
            DOWNLOAD_RUNS,
            load.spark.sql(f"SELECT {run_no} AS run_no, {literal(now)} AS started_at"),
        )
    return run_no


def ingest_downloads(
    warehouse: Warehouse,
    root: str,
    decoder: Decoder = decode_by_extension,
    exchange_id: int | None = None,
    feeds: Sequence[Feed] = FEEDS,
    member: str = SummaryLayout().member,
    portion_bytes: int = PORTION_BYTES,
) -> int:
    """Ingest every file that is new or whose timestamp or size changed since it was last ingested, then stop.

    A file's content, its rows in the daily tables and its `taken_files` entry are committed atomically, so each file
    version is ingested exactly once, even if a run is interrupted. A backlog is committed in batches of whole dates,
    oldest first. The stream advances only after the last batch, so a restart resumes from the one that failed. Source
    folders are never modified. Returns the run number, which starts at 1 and also counts runs that ingest nothing.
    """
    run_no = _begin_run(warehouse)

    def process_batch(_: Load, listing_df: DataFrame) -> None:
        for file_batch in split_backlog_into_batches(
            warehouse.snapshot(), listing_df, portion_bytes
        ):
            with warehouse.load() as load:
                ingested_df = ingest_new_downloads(
                    load, file_batch, decoder, member=member
                )
                load.append(
                    INGESTED_FILES, ingested_df.selectExpr("*", f"{run_no} AS run_no")
                )
                ingest_new_files(load, read_stored_landing(load), feeds)

    run_until_idle(
        warehouse,
        "downloads",
        stream_downloads(warehouse.spark, root, exchange_id),
        process_batch,
    )
    return run_no


def summarize_ingested_files(snapshot: Snapshot) -> DataFrame:
    """Return the ingestion count, latest run number, row count and share quantity per file and table."""
    ingest_stats_df = (
        snapshot.read(INGESTED_FILES)
        .groupBy("file_id", "exchange_id", "file_name")
        .agg(*exprs("int(count(*)) AS times_taken", "max(run_no) AS last_run"))
    )
    return ingest_stats_df.join(compute_file_totals(snapshot), "file_id").selectExpr(
        "exchange_id",
        "file_name AS download_name",
        "table_name",
        "times_taken",
        "last_run",
        "row_count",
        "quantity",
    )
