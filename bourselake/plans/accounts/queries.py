"""Named queries on the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.operators.columns import AuditInfo
from bourselake.plans import defaults
from bourselake.plans.accounts.loads import run_pending_loads, read_inputs
from bourselake.storage.ledger import Ledger
from bourselake.storage.warehouse import Warehouse


def warehouse_load_ledger(
    spark: SparkSession, data_dir: str, audit: AuditInfo = defaults.AUDIT
) -> DataFrame:
    """Load flows, prices and daily facts in one run, and count the rows read, stored, quarantined and skipped."""
    ledger = Ledger(Warehouse.temporary(spark), audit.load_date.isoformat(), audit)
    run_pending_loads(ledger, read_inputs(spark, data_dir))
    return ledger.entries()
