"""Named queries on daily market summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans import defaults
from bourselake.plans.landing.catalog import read_catalog
from bourselake.plans.landing.feed import load_feed, read_landing
from bourselake.plans.prices.bars import build_daily_bars
from bourselake.plans.quotes import analytics, summary
from bourselake.sources.tables import read_tables
from bourselake.storage.warehouse import Warehouse


def market_summary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily summary archives into the ready-market and futures tables, and return their union."""
    warehouse = load_feed(
        Warehouse.temporary(spark),
        read_landing(spark, data_dir),
        summary.MARKET_SUMMARY_FEED,
    )
    return (
        warehouse.read(summary.READY_MARKET)
        .unionByName(warehouse.read(summary.FUTURES_MARKET))
        .drop("file_date")
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each summary archive's members and report whether its closing list is readable."""
    return summary.archive_report(read_catalog(spark, data_dir))
