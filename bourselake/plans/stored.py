"""Registry of all warehouse tables, used for warehouse-wide queries and maintenance."""

from __future__ import annotations

from bourselake.plans.date_discovery import DATE_ORDERS
from bourselake.plans.flows import cleaning, lists, reload, star
from bourselake.plans.ingest import daily, facts, intake, redownloads
from bourselake.plans.landing.feed import get_feed_tables
from bourselake.plans.master import hierarchy, listings
from bourselake.plans.prices import dating, fact
from bourselake.plans.quotes import current
from bourselake.plans.reports import series
from bourselake.sources.csv_folders import (
    MALFORMED_LINES,
    HEADER_ERRORS,
    MALFORMED_FILES,
)
from bourselake.sources.documents import DOCUMENT_TABLES
from bourselake.storage.ledger import LEDGER, REJECTED_LOADS
from bourselake.storage.warehouse import Snapshot
from bourselake.streaming import downloads, monitors

TABLES = {
    table.name: table
    for table in (
        cleaning.INVESTOR_FLOWS,
        cleaning.SKIPPED_FLOW_FILES,
        star.FLOW_LOOKUPS,
        star.FLOW_COMBOS,
        star.FLOW_FACT,
        star.UNMAPPED_FLOWS,
        lists.INVALID_LOOKUP_LISTS,
        HEADER_ERRORS,
        MALFORMED_LINES,
        MALFORMED_FILES,
        reload.FLOW_FILES,
        reload.CURRENT_FLOWS,
        fact.STOCK_DAILY,
        fact.LAST_BARS,
        dating.FILE_FORMATS,
        DATE_ORDERS,
        fact.REJECTED_PRICE_LINES,
        fact.UNKNOWN_QUOTES,
        intake.LANDING_FILES,
        intake.TEXT_BLOCKS,
        downloads.DOWNLOAD_RUNS,
        downloads.INGESTED_FILES,
        *DOCUMENT_TABLES,
        *get_feed_tables(daily.FEEDS),
        *daily.OUTCOME_TABLES,
        redownloads.DOWNLOADS,
        *facts.FACT_TABLES,
        facts.QUARANTINED_FACTS,
        current.DAILY_QUOTES,
        series.MEETING_CALENDAR,
        series.MONTHLY_SUMMARY,
        listings.STOCK_MASTER,
        *(entity.table for entity in hierarchy.ENTITIES.values()),
        hierarchy.REJECTED_ENTITIES,
        monitors.WEEKLY_NET,
        monitors.FEED_COMPLETENESS,
        monitors.VOLUME_MATCHES,
        LEDGER,
        REJECTED_LOADS,
    )
}


def register_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temporary view of the same name, for use with `spark.sql`."""
    for name, table in TABLES.items():
        if snapshot.has(table):
            snapshot.read(table).createOrReplaceTempView(name)
