"""CLI subcommand implementations. Each job's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.sql import literal
from bourselake.operators.columns import AuditInfo
from bourselake.plans.accounts import loads as accounted
from bourselake.plans.flows import cleaning, lists, reload, star
from bourselake.plans.ingest import daily, facts, intake, redownloads
from bourselake.plans.landing import delivery
from bourselake.plans.landing.catalog import (
    CATALOG_COLUMNS,
    with_catalog_columns,
    read_catalog,
)
from bourselake.plans.landing.feed import Feed, Landing, read_landing
from bourselake.plans.master import hierarchy, listings
from bourselake.plans.named import QUERIES
from bourselake.plans.prices import dating, fact
from bourselake.plans.prices.bars import with_trade_date
from bourselake.plans.quotes.current import DAILY_QUOTES, upsert_quotes
from bourselake.plans.quotes.summary import SummaryLayout
from bourselake.plans.reports import sections, series
from bourselake.plans.stored import TABLES, register_views
from bourselake.sources import csv_folders
from bourselake.sources.downloads import list_downloads
from bourselake.sources.lookups import read_list_folder, read_lookup_list
from bourselake.sources.tables import read_table, stream_table, write_table
from bourselake.storage.database import Database
from bourselake.storage.ledger import Ledger
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Warehouse
from bourselake.streaming import downloads, loads, monitors


class Run:
    """Job context: the parsed CLI options, with accessors for the configured inputs and warehouse."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def audit(self) -> AuditInfo:
        return AuditInfo(self.options.load_date, self.options.user)

    @cached_property
    def ledger(self) -> Ledger:
        """Return the ledger for this run. The run id defaults to the UTC timestamp of first access."""
        return Ledger(
            self.warehouse,
            self.options.run_id or datetime.now(UTC).isoformat(),
            self.audit,
        )

    def table(self, name: str, missing_ok: bool = False) -> DataFrame:
        return read_table(self.spark, self.options.input, name, missing_ok)

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, self.options.input, name, self.options.batch_bytes
        )

    def database(self) -> Database:
        password_file = self.options.password_file
        password = (
            Path(password_file).read_text().rstrip("\r\n") if password_file else None
        )
        return Database(self.spark, self.options.url, self.options.login, password)

    def flow_lines(self, missing_ok: bool = False) -> DataFrame:
        """Return raw flow lines from the source table, or from `--folder` with malformed lines quarantined."""
        if self.options.folder:
            files = csv_folders.list_flow_files(
                self.spark, self.options.folder, self.options.exchange_id
            )
            return csv_folders.ingest_csv_lines(
                self.warehouse, csv_folders.FLOW_CSV, files, self.options.multiline
            )
        return self.table("flow_rows", missing_ok)

    def price_lines(self) -> DataFrame:
        """Return raw price lines from the source table, or from `--folder` with malformed lines quarantined."""
        if self.options.folder:
            files = csv_folders.list_price_files(self.spark, self.options.folder)
            return csv_folders.ingest_csv_lines(
                self.warehouse, csv_folders.PRICE_CSV, files, self.options.multiline
            )
        return self.table("price_rows")

    def flow_dimensions(self) -> star.FlowDimensions:
        return star.read_dimensions(self.spark, self.options.input)

    def stocks(self) -> DataFrame:
        """Return the warehouse's stock master if it exists, falling back to the source table."""
        snapshot = self.warehouse.snapshot()
        return (
            snapshot.read(listings.STOCK_MASTER)
            if snapshot.has(listings.STOCK_MASTER)
            else self.table("stocks")
        )

    def listing(self) -> DataFrame:
        """Return the catalog of landing files without reading their contents."""
        if not self.options.folder:
            return read_catalog(self.spark, self.options.input)
        return with_catalog_columns(
            materialize(
                list_downloads(
                    self.spark, self.options.folder, self.options.exchange_id
                )
            )
        )

    def landing(self, retry_failed: bool = False) -> Landing:
        """Return the landing files from the source tables, or from `--folder` after ingesting new downloads."""
        if not self.options.folder:
            return read_landing(self.spark, self.options.input)
        listing_df = list_downloads(
            self.spark, self.options.folder, self.options.exchange_id
        )
        with self.warehouse.load() as load:
            intake.ingest_new_downloads(
                load, listing_df, self.options.decoder, retry_failed
            )
        return intake.read_stored_landing(load)

    def recent_landing(self) -> Landing:
        recent = self.landing().where(
            f"arrived_at >= {literal(self.options.arrived_since)}"
        )
        return recent.on_dates(recent.files)

    def summary_layout(self) -> SummaryLayout:
        return (
            SummaryLayout(date_formats=())
            if self.options.discover_dates
            else SummaryLayout()
        )

    def report_layout(self) -> sections.ReportLayout:
        return (
            sections.ReportLayout(date_formats=())
            if self.options.discover_dates
            else sections.ReportLayout()
        )

    def feeds(self) -> tuple[Feed, ...]:
        return daily.build_feeds(self.summary_layout(), self.report_layout())


def clean_flows(run: Run) -> DataFrame:
    """Clean investor-flow files into one table, and show the files skipped because of their name or location."""
    cleaning.store_clean_flows(
        run.warehouse,
        run.flow_lines(missing_ok=True),
        run.options.kind or cleaning.FLOW_KINDS,
    )
    return run.warehouse.read(cleaning.SKIPPED_FLOW_FILES)


def load_flows(run: Run) -> None:
    """Load investor-flow files into the star schema."""
    accounted.load_flows(run.ledger, run.flow_lines(), run.flow_dimensions())


def reload_flow_days(run: Run) -> None:
    """Merge late-arriving and corrected flow files, keeping only the latest version of each day."""
    lines_df = run.flow_lines()
    reload.reload_days(run.warehouse, lines_df, reload.list_dated_files(lines_df))


def add_lookups(run: Run) -> None:
    """Add client types or sectors from a CSV lookup list to the flow dimensions."""
    options = run.options
    labels_df = read_lookup_list(
        run.spark,
        options.csv,
        options.kind,
        options.key_column,
        options.description_column,
    )
    with run.warehouse.load() as load:
        star.add_lookups(load, labels_df, run.flow_dimensions(), run.audit)


def load_lookup_lists(run: Run) -> DataFrame:
    """Load client types and sectors from CSV lookup lists, replay quarantined flows, and show invalid lists."""
    lookups_df = (
        read_list_folder(run.spark, run.options.folder)
        if run.options.folder
        else run.table("lookup_lists")
    )
    with run.warehouse.load() as load:
        lists.load_lists(load, lookups_df, run.flow_dimensions(), run.audit)
    replay_flows(run)
    return run.warehouse.read(lists.INVALID_LOOKUP_LISTS)


def replay_flows(run: Run) -> None:
    """Move quarantined flow rows into the star schema if their labels now exist in the dimensions."""
    with run.warehouse.load() as load:
        star.replay_quarantine(load, run.flow_dimensions(), run.audit)


def load_prices(run: Run) -> None:
    """Merge initial or backfill price downloads into the stock daily fact table."""
    lines_df = run.price_lines()
    formats = run.options.date_format
    with run.ledger.load(fact.LEDGER_ENTRY) as (load, count):
        if run.options.discover_dates:
            date_parser = dating.discover_dates(load, lines_df)
        elif run.options.infer_dates:
            date_parser = dating.record_formats(
                load, lines_df, formats or dating.DATE_FORMATS
            )
        else:
            date_parser = (
                partial(with_trade_date, date_formats=formats)
                if formats
                else with_trade_date
            )
        fact.merge_price_lines(
            load,
            lines_df,
            run.stocks(),
            run.audit,
            date_parser,
            run.options.stocks_per_range,
            count,
        )


def load_all(run: Run) -> DataFrame:
    """Load flows, prices and daily facts once per run id (default: the load date), and show the run's ledger."""
    ledger = Ledger(
        run.warehouse,
        run.options.run_id or run.options.load_date.isoformat(),
        run.audit,
    )
    inputs = accounted.read_inputs(run.spark, run.options.input)._replace(
        stocks=run.stocks()
    )
    accounted.run_pending_loads(ledger, inputs, run.options.stocks_per_range)
    return ledger.entries()


def export_table(run: Run) -> None:
    """Atomically append a warehouse table's rows to a database table."""
    options = run.options
    df = (
        run.warehouse.read(TABLES[options.name])
        .where(options.where)
        .selectExpr(*options.columns)
    )
    run.database().append(options.table or options.name, df)


def import_table(run: Run) -> None:
    """Copy a database table, such as the stock master, into a source table that does not exist yet."""
    options = run.options
    df = (
        run.database()
        .read(options.table or options.name, ["*"], options.split_by)
        .selectExpr(*options.columns)
    )
    write_table(df, options.input, options.name)


def list_files(run: Run) -> DataFrame:
    """List the landing files with their date and feed."""
    return run.listing().selectExpr(*CATALOG_COLUMNS)


def missing_downloads(run: Run) -> DataFrame:
    """List the download URLs for business days with no file, up to the target date."""
    files_df = run.listing()
    pending_df = delivery.find_pending_days(
        delivery.get_expected_days(files_df, until=run.options.date), files_df
    )
    return delivery.build_manifest(pending_df, run.options.base_url)


def ingest(run: Run) -> DataFrame:
    """Load new landing files into the ten daily tables, and show the rejected files."""
    landing = run.landing(run.options.retry_rejected)
    ingest_fn = daily.ingest_new_files
    if run.options.copies_replace:
        landing = redownloads.strip_copy_suffixes(landing)
        ingest_fn = redownloads.merge_downloads
    # Commit each feed separately, so a restart only reprocesses the unfinished feeds.
    for feed in run.feeds():
        if not run.options.feed or feed.name in run.options.feed:
            with run.warehouse.load() as load:
                ingest_fn(load, landing, [feed], run.options.retry_rejected)
    return run.warehouse.read(daily.REJECTED_FILES).drop("row_counts")


def daily_run(run: Run) -> DataFrame:
    """Overwrite one date in the ten daily tables, and show its load status and any downloads needed."""
    landing = run.landing()
    with run.warehouse.load() as load:
        daily.reload_date(load, landing, run.options.date, run.feeds())
    return daily.get_date_status(load, landing.files, run.options.date)


def load_daily_facts(run: Run) -> None:
    """Join futures quotes, off-market trades, open interest and index weights to stocks and load them as facts."""
    landing = run.recent_landing()
    with run.ledger.load(*facts.LEDGER_ENTRIES) as (load, count):
        facts.load_daily_facts(
            load,
            landing,
            run.stocks(),
            run.table("exchanges"),
            run.summary_layout(),
            count,
        )


def update_quotes(run: Run) -> None:
    """Upsert market summaries into the current quotes, then update the stock master and daily fact table."""
    contents_df = run.recent_landing().contents
    with run.warehouse.load() as load:
        upsert_quotes(load, contents_df, run.summary_layout())
        trade_dates_df = load.offered(DAILY_QUOTES).select("trade_date").distinct()
        quotes_df = load.read(DAILY_QUOTES).join(
            trade_dates_df, "trade_date", "left_semi"
        )
        stocks_df = run.stocks()
        if run.options.add_listings:
            listings.add_new_listings(
                load, quotes_df, stocks_df, run.table("industries")
            )
            stocks_df = load.read(listings.STOCK_MASTER)
        fact.merge_quotes(
            load, quotes_df, stocks_df, run.audit, run.options.stocks_per_range
        )


def update_report_series(run: Run) -> None:
    """Upsert daily reports into the meeting calendar and the monthly market series."""
    sections_df = materialize(sections.extract_section_rows(run.recent_landing()))
    with run.warehouse.load() as load:
        series.upsert_meetings(
            load,
            sections.board_meetings(sections_df, run.report_layout()),
            run.stocks(),
        )
        series.upsert_monthly_summaries(load, sections.six_month_summary(sections_df))


def load_entities(run: Run) -> DataFrame:
    """Load master data and the report rows that reference it, parent tables first, and show the row counts."""
    master = hierarchy.extract_master_entities(
        *map(run.table, ("places", "exchanges", "industries")), run.stocks()
    )
    hierarchy.load_hierarchy(
        run.warehouse, master | hierarchy.extract_report_entities(run.landing(), master)
    )
    return hierarchy.count_entity_rows(run.warehouse.snapshot())


def stream_files(run: Run) -> None:
    """Ingest the landing files added since the last run, and update feed completeness and off-market share."""
    files_df = run.stream("landing_files")
    loads.ingest_files(
        run.warehouse, files_df, run.table("doc_pages"), run.table("doc_grid")
    )
    monitors.track_feed_completeness(run.warehouse, files_df)
    monitors.track_off_market_volume(run.warehouse, files_df)


def stream_downloads(run: Run) -> DataFrame:
    """Ingest new, backdated and overwritten files from the download folders, and show those ingested by this run."""
    options, feeds = run.options, run.feeds()
    run_no = downloads.ingest_downloads(
        run.warehouse,
        options.folder,
        options.decoder,
        options.exchange_id,
        feeds,
        portion_bytes=options.portion_bytes,
    )
    return run.warehouse.read(downloads.INGESTED_FILES).where(f"run_no = {run_no}")


def stream_flows(run: Run) -> None:
    """Load the flow lines added since the last run into the star schema and the weekly totals."""
    lines_df = run.stream("flow_rows")
    loads.load_flows(run.warehouse, lines_df, run.flow_dimensions(), run.audit)
    monitors.track_weekly_net(run.warehouse, lines_df)


def stream_prices(run: Run) -> None:
    """Merge the price lines added since the last run into the stock daily fact table."""
    loads.load_prices(
        run.warehouse,
        run.stream("price_rows"),
        run.stocks(),
        run.audit,
        run.options.stocks_per_range,
    )


def query(run: Run) -> DataFrame:
    """Run a named query on the source tables."""
    return QUERIES[run.options.name](run.spark, run.options.input)


def sql(run: Run) -> DataFrame:
    """Run a Spark SQL statement on the warehouse's tables."""
    register_views(run.warehouse.snapshot())
    return run.spark.sql(run.options.statement)


def compact(run: Run) -> None:
    """Compact tables into fewer files, and print the folders that the warehouse no longer references."""
    with run.warehouse.load() as load:
        for name in run.options.tables:
            load.compact(TABLES[name])
    print(*run.warehouse.snapshot().unused_folders(), sep="\n")
