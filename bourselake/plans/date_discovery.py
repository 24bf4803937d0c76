"""Infer, store and apply the date field order of each source file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from bourselake.operators.date_orders import infer_field_orders, with_parsed_date
from bourselake.operators.shuffles import deduplicate_rows
from bourselake.storage.warehouse import Load, Snapshot, Table

logger = logging.getLogger(__name__)

DATE_ORDERS = Table(
    "file_date_orders",
    {
        "source": "string",
        "source_file": "string",
        "field_order": "string",
        "ambiguous": "boolean",
        "dated_lines": "bigint",
    },
    key=("source", "source_file"),
)


def store_date_orders(load: Load, lines: DataFrame) -> None:
    """Infer and upsert the date field order of each file in `lines(source, source_file, line_no, date_text)`.

    Duplicate lines count once. Logs a warning if any file's dates are ambiguous or unparseable.
    """
    deduplicated = deduplicate_rows(
        lines.select(*DATE_ORDERS.key, "line_no", "date_text")
    )
    orders = load.upsert(
        DATE_ORDERS, infer_field_orders(deduplicated, DATE_ORDERS.key, "date_text")
    )
    if n_unresolved := orders.where("ambiguous OR field_order IS NULL").count():
        logger.warning(
            "The dates of %d files are ambiguous or unreadable; see %s.",
            n_unresolved,
            DATE_ORDERS.name,
        )


def apply_date_orders(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Join each line to its file's stored `field_order` and `ambiguous`, and parse `date_text` into `trade_date`."""
    return with_parsed_date(
        lines, snapshot.read(DATE_ORDERS), DATE_ORDERS.key, "date_text", "trade_date"
    )
