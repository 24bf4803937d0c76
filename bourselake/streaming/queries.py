"""Named queries that stream a source table into a temporary warehouse and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans import defaults
from bourselake.plans.flows.star import compute_combo_totals, read_dimensions
from bourselake.plans.ingest.daily import get_file_row_counts
from bourselake.plans.prices.bars import BAR_KEY, OHLCV_COLUMNS
from bourselake.sources.tables import read_table, read_tables, stream_table
from bourselake.storage.warehouse import Warehouse
from bourselake.streaming import loads


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each daily file exactly once as it lands and return row counts per file and table."""
    warehouse = Warehouse.temporary(spark)
    files = stream_table(spark, data_dir, "landing_files")
    loads.ingest_files(
        warehouse, files, *read_tables(spark, data_dir, "doc_pages", "doc_grid")
    )
    return get_file_row_counts(warehouse.snapshot()).drop("rejected")


def stream_flow_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow star schema from a stream and return fact totals per combination."""
    warehouse = Warehouse.temporary(spark)
    initial_dimensions = read_dimensions(spark, data_dir)
    loads.load_flows(
        warehouse,
        stream_table(spark, data_dir, "flow_rows"),
        initial_dimensions,
        defaults.AUDIT,
    )
    return compute_combo_totals(warehouse.snapshot())
