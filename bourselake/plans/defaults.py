"""Fixed dates that make the named queries reproducible; scheduled jobs take their dates from the command line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bourselake.functions.sql import literal
from bourselake.operators.columns import AuditInfo

AUDIT = AuditInfo(load_date=date(2025, 2, 3))

# The date used to demonstrate the daily run.
TARGET_DATE = date(2025, 1, 3)

# The incremental queries first load the data that arrived before these dates and then merge in the rest.
FILE_CUTOFF = date(2025, 1, 1)
PRICE_CUTOFF = date(2024, 11, 1)

# The volume model is trained on the bars before this date and evaluated on the rest.
VOLUME_TEST_START = date(2024, 10, 1)


def split_by_cutoff(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows by `arrived_at` into an initial batch (before the cutoff) and an incremental batch (on or after)."""
    return df.where(f"arrived_at < {literal(cutoff)}"), df.where(
        f"arrived_at >= {literal(cutoff)}"
    )
