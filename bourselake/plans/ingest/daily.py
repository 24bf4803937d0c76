"""Ingest landed files into the ten daily tables and record the outcome for each file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.operators.columns import union_by_name
from bourselake.operators.joins import SMALL_TABLE_BYTES, estimate_size_bytes
from bourselake.plans.landing.feed import (
    FEED_ERRORS,
    FILE_COLUMNS,
    Feed,
    Landing,
    define_daily_table,
    get_feed_tables,
    replace_files,
    with_table_names,
)
from bourselake.plans.off_market.trades import OFF_MARKET_FEED
from bourselake.plans.quotes.summary import (
    MARKET_SUMMARY_FEED,
    SummaryLayout,
    build_summary_feed,
)
from bourselake.plans.reports.sections import ReportLayout
from bourselake.plans.reports.tables import REPORT_FEED, build_report_feed
from bourselake.plans.workbooks.sheets import INDEX_WEIGHTS_FEED, OPEN_INTEREST_FEED
from bourselake.sources.downloads import FILE_VERSION_KEY, filter_new_or_changed
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load, Snapshot

FEEDS = (
    MARKET_SUMMARY_FEED,
    OFF_MARKET_FEED,
    OPEN_INTEREST_FEED,
    INDEX_WEIGHTS_FEED,
    REPORT_FEED,
)
DAILY_TABLES = tuple(table for feed in FEEDS for table in feed.tables)

# `row_counts` maps each table of the file's feed to the number of rows loaded into it from that file.
_OUTCOME_COLUMNS = {
    "file_name": "string",
    "feed": "string",
    "arrived_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "row_counts": "map<string,bigint>",
}
LOADED_FILES = define_daily_table("loaded_files", _OUTCOME_COLUMNS)
REJECTED_FILES = define_daily_table(
    "rejected_files", {**_OUTCOME_COLUMNS, "reason": "string"}
)
OUTCOME_TABLES = (LOADED_FILES, REJECTED_FILES)


def build_feeds(
    summary_layout: SummaryLayout, report_layout: ReportLayout
) -> tuple[Feed, ...]:
    """Return the five feeds, using custom layouts for market summaries and reports."""
    return (
        build_summary_feed(summary_layout),
        OFF_MARKET_FEED,
        OPEN_INTEREST_FEED,
        INDEX_WEIGHTS_FEED,
        build_report_feed(report_layout),
    )


def _row_counts_expr(feed: Feed) -> str:
    entries = (f"'{table.name}', coalesce({table.name}, 0)" for table in feed.tables)
    return f"map({comma_join(entries)})"


def _compute_file_outcomes(df: DataFrame, files: DataFrame) -> DataFrame:
    """Count each file's rows by `table_name`; reject files with no data rows, giving their errors as the reason."""
    is_error = f"table_name = '{FEED_ERRORS.name}'"
    file_stats = df.groupBy("file_id").agg(
        *exprs(
            *(
                f"count_if(table_name = '{table.name}') AS {table.name}"
                for table in DAILY_TABLES
            ),
            f"count_if(NOT {is_error}) AS stored_rows",
            f"array_join(sort_array(collect_set(reason) FILTER (WHERE {is_error})), ', ') AS faults",
        )
    )
    counts_by_feed = " ".join(
        f"WHEN '{feed.name}' THEN {_row_counts_expr(feed)}" for feed in FEEDS
    )
    return files.join(file_stats, "file_id", "left").selectExpr(
        *FILE_COLUMNS,
        "file_name",
        "feed",
        "arrived_at",
        "size_bytes",
        f"CASE feed {counts_by_feed} END AS row_counts",
        "coalesce(faults, 'no_rows') AS reason",
        f"IF(stored_rows > 0, '{LOADED_FILES.name}', '{REJECTED_FILES.name}') AS table_name",
    )


def _filter_landing(
    landing: Landing, selected_files: DataFrame, feeds: Sequence[Feed]
) -> tuple[Landing, Sequence[Feed]]:
    """Filter the landing to the selected files and drop feeds with no selected files.

    Files are filtered with a join, and their dates prune the partitions of every date-partitioned table. A daily
    run therefore avoids scanning the full history, and only the feed names are collected to the driver.
    """
    selected_files = materialize(selected_files.drop("file_bytes"))
    feed_names = {
        name for (name,) in selected_files.select("feed").distinct().collect()
    }
    file_ids = selected_files.select("file_id")
    files, pages, grid, blocks = landing.on_dates(selected_files)
    if estimate_size_bytes(file_ids) <= SMALL_TABLE_BYTES:
        # A broadcast join needs no shuffle, so it is worth dropping other files' pages and cells before parsing.
        pages, grid = (
            df.join(file_ids.hint("broadcast"), "file_id", "left_semi")
            for df in (pages, grid)
        )
    files = (
        files.join(file_ids, "file_id", "left_semi")
        if blocks is None
        else selected_files
    )
    return Landing(files, pages, grid, blocks), [
        feed for feed in feeds if feed.name in feed_names
    ]


def _ingest_files(load: Load, landing: Landing, feeds: Sequence[Feed]) -> None:
    if feeds:
        load.delete_from(OUTCOME_TABLES, landing.files.select("file_date", "file_id"))
        replace_files(load, landing, feeds)
        written = with_table_names(
            {table: load.offered(table) for table in (*DAILY_TABLES, FEED_ERRORS)}
        )
        load.distribute(_compute_file_outcomes(written, landing.files), OUTCOME_TABLES)


def preview_rejected_files(
    landing: Landing, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Dry-run an ingest and return the rows it would write to `REJECTED_FILES`."""
    preview_rows = union_by_name(
        *(
            feed.preview(landing).select("file_id", "table_name", "reason")
            for feed in feeds
        )
    )
    return _compute_file_outcomes(preview_rows, landing.of(feeds).files).where(
        f"table_name = '{REJECTED_FILES.name}'"
    )


def ingest_new_files(
    load: Load,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    retry_rejected: bool = False,
) -> None:
    """Incrementally ingest the feeds' new files, rejecting invalid ones with a reason instead of failing the load.

    A known file whose arrival time or size has changed is treated as a re-download and replaces its previous rows.
    `retry_rejected` also reprocesses rejected files, for example after their documents have been decoded.
    """
    landing = landing.of(feeds)
    outcome_tables = [
        table
        for table in ((LOADED_FILES,) if retry_rejected else OUTCOME_TABLES)
        if load.has(table)
    ]
    if outcome_tables:
        processed_files = union_by_name(
            *(load.read(table).select(*FILE_VERSION_KEY) for table in outcome_tables)
        )
        landing, feeds = _filter_landing(
            landing, filter_new_or_changed(landing.files, processed_files), feeds
        )
    _ingest_files(load, landing, feeds)


def reload_date(
    load: Load, landing: Landing, target_date: date, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite all data for one file date with the current contents of that date's files."""
    date_df = load.spark.sql(f"SELECT {literal(target_date)} AS file_date")
    load.delete_from((*get_feed_tables(FEEDS), *OUTCOME_TABLES), date_df)
    selected_files = (
        landing.on_dates(date_df)
        .of(feeds)
        .files.where(f"file_date = {literal(target_date)}")
    )
    _ingest_files(load, *_filter_landing(landing, selected_files, feeds))


def get_file_row_counts(snapshot: Snapshot) -> DataFrame:
    """Return one row per ingested file and feed table, with its `row_count` and `rejected` flag."""
    outcomes = union_by_name(
        snapshot.read(LOADED_FILES).selectExpr("*", "false AS rejected"),
        snapshot.read(REJECTED_FILES).selectExpr("*", "true AS rejected"),
    )
    by_table = outcomes.selectExpr(
        "*", "explode(row_counts) AS (table_name, row_count)"
    )
    return by_table.selectExpr(
        "file_id", "table_name", "exchange_id", "file_date", "row_count", "rejected"
    )


def summarize_ingest(snapshot: Snapshot) -> DataFrame:
    """Count files, rejected files and stored rows per exchange, file date and table."""
    return (
        get_file_row_counts(snapshot)
        .groupBy("exchange_id", "file_date", "table_name")
        .agg(
            *exprs(
                "count(*) AS file_count",
                "count_if(rejected) AS rejected_files",
                "sum(row_count) AS row_count",
            )
        )
    )


def get_date_status(
    snapshot: Snapshot, files: DataFrame, target_date: date
) -> DataFrame:
    """Count one date's files and rows per exchange and table, flagging exchanges where no file name has that date."""
    exchanges = files.groupBy("exchange_id").agg(
        *exprs(
            f"NOT any(contains(file_name, {literal(target_date.isoformat())})) AS needs_download"
        )
    )
    table_names = comma_join(literal(table.name) for table in DAILY_TABLES)
    return (
        exchanges.selectExpr("*", f"explode(array({table_names})) AS table_name")
        .join(
            summarize_ingest(snapshot).where(f"file_date = {literal(target_date)}"),
            ["exchange_id", "table_name"],
            "left",
        )
        .selectExpr(
            "exchange_id",
            "table_name",
            "coalesce(file_count, 0) AS file_count",
            "coalesce(row_count, 0) AS row_count",
            "needs_download",
        )
    )
