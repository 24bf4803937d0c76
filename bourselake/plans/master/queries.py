"""Named queries on master data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans import defaults
from bourselake.plans.landing.catalog import read_catalog
from bourselake.plans.landing.feed import read_landing
from bourselake.plans.master import hierarchy, listings, overview
from bourselake.plans.prices.bars import get_latest_bars
from bourselake.sources.tables import read_tables
from bourselake.storage.warehouse import Warehouse

MASTER_TABLES = ("places", "exchanges", "industries", "stocks")


def entity_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight related entities, parents first, and count the stored and rejected rows of each."""
    warehouse = Warehouse.temporary(spark)
    master_entities = hierarchy.extract_master_entities(
        *read_tables(spark, data_dir, *MASTER_TABLES)
    )
    hierarchy.load_hierarchy(
        warehouse,
        master_entities
        | hierarchy.extract_report_entities(
            read_landing(spark, data_dir), master_entities
        ),
    )
    return hierarchy.count_entity_rows(warehouse.snapshot())


def entity_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List master-data rows orphaned by a broken parent or ancestor reference, with the reason."""
    return hierarchy.find_orphans(
        hierarchy.extract_master_entities(*read_tables(spark, data_dir, *MASTER_TABLES))
    )


def stock_overview(
    spark: SparkSession, data_dir: str, day: date = defaults.TARGET_DATE
) -> DataFrame:
    """Combine all daily feeds into one row per stock as of the given date."""
    lines, stocks, industries = read_tables(
        spark, data_dir, "price_rows", "stocks", "industries"
    )
    return overview.get_stocks_as_of(
        day,
        get_latest_bars(lines, stocks),
        stocks,
        industries,
        read_landing(spark, data_dir),
    )
