"""Load flows, prices and daily facts, publishing each only if its row counts reconcile."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.flows import star
from bourselake.plans.flows.cleaning import clean_flows
from bourselake.plans.ingest import facts
from bourselake.plans.landing.feed import Landing, read_landing
from bourselake.plans.prices import fact
from bourselake.sources.tables import read_tables
from bourselake.storage.ledger import Ledger, UnbalancedLoadError

logger = logging.getLogger(__name__)


class Inputs(NamedTuple):
    """Inputs to the flow, price and daily fact loads."""

    flow_lines: DataFrame
    price_lines: DataFrame
    stocks: DataFrame
    exchanges: DataFrame
    flow_dimensions: star.FlowDimensions
    landing: Landing


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the inputs from a directory of source tables."""
    tables = read_tables(
        spark, data_dir, "flow_rows", "price_rows", "stocks", "exchanges"
    )
    return Inputs(
        *tables, star.read_dimensions(spark, data_dir), read_landing(spark, data_dir)
    )


def load_flows(
    ledger: Ledger, lines: DataFrame, initial_dimensions: star.FlowDimensions
) -> None:
    """Load flow files like `load_flow_star`, and record their line counts by outcome in the ledger."""
    with ledger.warehouse.load() as load:
        star.update_dimensions(
            load, clean_flows(lines), initial_dimensions, ledger.audit
        )
    with ledger.load(star.LEDGER_ENTRY) as (load, count):
        star.replace_file_facts(load, lines, ledger.audit, count)


def run_pending_loads(
    ledger: Ledger, inputs: Inputs, stocks_per_range: int = fact.STOCKS_PER_RANGE
) -> None:
    """Run the loads not yet published for the ledger's run, so that a rerun completes only the remaining ones.

    A load that fails row count reconciliation does not block the others. Its error is raised at the end.
    """

    def flows() -> None:
        load_flows(ledger, inputs.flow_lines, inputs.flow_dimensions)

    def prices() -> None:
        with ledger.load(fact.LEDGER_ENTRY) as (load, count):
            fact.merge_price_lines(
                load,
                inputs.price_lines,
                inputs.stocks,
                ledger.audit,
                stocks_per_range=stocks_per_range,
                count=count,
            )

    def daily_facts() -> None:
        with ledger.load(*facts.LEDGER_ENTRIES) as (load, count):
            facts.load_daily_facts(
                load, inputs.landing, inputs.stocks, inputs.exchanges, count=count
            )

    published = {entry.table_name for entry in ledger.entries().collect()}
    errors = []
    loaders = {
        star.LEDGER_ENTRY: flows,
        fact.LEDGER_ENTRY: prices,
        facts.LEDGER_ENTRIES[0]: daily_facts,
    }
    for entry, loader in loaders.items():
        if entry in published:
            logger.info(
                "Run %s has already loaded the %s.", ledger.run_id, loader.__name__
            )
            continue
        try:
            loader()
        except UnbalancedLoadError as error:
            errors.append(str(error))
    if errors:
        raise UnbalancedLoadError(" ".join(errors))
