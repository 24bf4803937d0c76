"""Streaming warehouse loads for daily files, flows and prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from bourselake.operators.columns import AuditInfo
from bourselake.plans.flows.cleaning import LINE_KEY, clean_flows
from bourselake.plans.flows.star import (
    FLOW_FACT,
    UNMAPPED_FLOWS,
    FlowDimensions,
    append_facts,
    update_dimensions,
)
from bourselake.plans.ingest.daily import ingest_new_files
from bourselake.plans.landing.catalog import with_catalog_columns
from bourselake.plans.landing.feed import Landing
from bourselake.plans.prices.fact import STOCKS_PER_RANGE, merge_price_lines
from bourselake.storage.scratch import cached
from bourselake.storage.warehouse import Load, Warehouse
from bourselake.streaming.runner import run_available


def ingest_files(
    warehouse: Warehouse, files: DataFrame, pages: DataFrame, grid: DataFrame
) -> None:
    """Ingest each newly landed file into the daily tables or the rejects; `pages` and `grid` are static DataFrames."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        with cached(batch_df):
            ingest_new_files(load, Landing(batch_df, pages, grid))

    run_available(warehouse, "daily_ingest", with_catalog_columns(files), process_batch)


def load_flows(
    warehouse: Warehouse,
    lines: DataFrame,
    initial_dimensions: FlowDimensions,
    audit: AuditInfo,
) -> None:
    """Update the market type and combination dimensions, then append new flow lines to the star schema.

    A file's lines may span micro-batches, so existing rows are replaced by line key rather than by file.
    """

    def process_batch(load: Load, flows_df: DataFrame) -> None:
        with cached(flows_df):
            update_dimensions(load, flows_df, initial_dimensions, audit)
            load.delete_from(
                (FLOW_FACT, UNMAPPED_FLOWS), flows_df.select("flow_date", *LINE_KEY)
            )
            append_facts(load, flows_df, audit)

    run_available(warehouse, "flow_star", clean_flows(lines), process_batch)


def load_prices(
    warehouse: Warehouse,
    lines: DataFrame,
    stocks: DataFrame,
    audit: AuditInfo,
    stocks_per_range: int = STOCKS_PER_RANGE,
) -> None:
    """Merge new price lines into the daily stock fact table; a late or revised bar corrects the next bar's `ldcp`."""
    process_batch = partial(
        merge_price_lines, stocks=stocks, audit=audit, stocks_per_range=stocks_per_range
    )
    run_available(warehouse, "stock_daily", lines, process_batch)
