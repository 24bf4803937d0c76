"""Named queries on off-market trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.landing.catalog import read_catalog
from bourselake.plans.landing.feed import load_feed, read_landing
from bourselake.plans.off_market import brokers
from bourselake.plans.off_market.trades import (
    BROKER_TRADES,
    CROSS_TRADES,
    OFF_MARKET_FEED,
    off_market_trades,
)
from bourselake.plans.prices.bars import get_latest_bars
from bourselake.sources.tables import read_table, read_tables
from bourselake.storage.warehouse import Table, Warehouse


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return off_market_trades(read_catalog(spark, data_dir))


def _load_and_read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    snapshot = load_feed(
        Warehouse.temporary(spark), read_landing(spark, data_dir), OFF_MARKET_FEED
    )
    return snapshot.read(table).drop("file_date")


def off_market_broker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily off-market files and return the broker-to-broker trades, with buyer and seller."""
    return _load_and_read_table(spark, data_dir, BROKER_TRADES)


def off_market_cross_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily off-market files and return the cross trades between clients of the same broker."""
    return _load_and_read_table(spark, data_dir, CROSS_TRADES)


def broker_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brokers by monthly off-market traded value, with their bought, sold and crossed totals."""
    return brokers.compute_net_positions(
        _read_trades(spark, data_dir), read_table(spark, data_dir, "brokers")
    )


def broker_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trade totals per seller and buyer pair, with broker names."""
    return brokers.compute_pair_totals(
        _read_trades(spark, data_dir), read_table(spark, data_dir, "brokers")
    )


def broker_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker trades that are reversed within a week, a sign of financing deals or wash trades."""
    return brokers.find_round_trips(_read_trades(spark, data_dir))


def broker_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score brokers by PageRank over off-market stock flows from seller to buyer."""
    return brokers.compute_pagerank(_read_trades(spark, data_dir))


def broker_netting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brokers whose trades must settle together on a date, with each broker's net payable or receivable."""
    return brokers.find_netting_groups(_read_trades(spark, data_dir))
