"""Infer each price file's date format from its contents.

A single date such as 03/04/2024 is ambiguous, but a whole file rarely is. Each file is assigned the format that parses
the most lines, with no fallback for the rest. `record_formats` chooses from candidate formats, which may lack
separators. `discover_dates` needs no candidates and parses any date made up of three fields.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bourselake.functions.dates import ISO_DATE, NAMED_MONTH_DATE, parse_date
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.operators.columns import with_parsed
from bourselake.operators.joins import look_up
from bourselake.operators.shuffles import deduplicate_rows
from bourselake.plans.date_discovery import apply_date_orders, store_date_orders
from bourselake.plans.prices.bars import DateParser
from bourselake.storage.warehouse import Load, Table

logger = logging.getLogger(__name__)

# Candidate formats in priority order: ties go to the earlier format.
DATE_FORMATS = (
    NAMED_MONTH_DATE,
    ISO_DATE,
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "ddMMMyyyy",
    "yyyyMMdd",
    "MMM dd, yyyy",
)

FILE_FORMATS = Table(
    "price_file_formats",
    {"file_name": "string", "date_format": "string", "finding": "string"},
    key=("file_name",),
)


def detect_file_formats(
    lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Detect each file's `date_format`, with a `finding` status of `clear`, `tied` or `not_found`."""
    parse_count_exprs = comma_join(
        f"count({parse_date('trade_date', date_format)})" for date_format in formats
    )
    best_format_expr = f"element_at(array({comma_join(map(literal, formats))}), int(array_position(readable, most)))"
    return (
        deduplicate_rows(lines.select("file_name", "line_no", "trade_date"))
        .groupBy("file_name")
        .agg(*exprs(f"array({parse_count_exprs}) AS readable"))
        .selectExpr("*", "array_max(readable) AS most")
        .selectExpr(
            "file_name",
            f"IF(most > 0, {best_format_expr}, NULL) AS date_format",
            """CASE WHEN most = 0 THEN 'not_found'
                    WHEN size(filter(readable, count -> count = most)) > 1 THEN 'tied'
                    ELSE 'clear' END AS finding""",
        )
    )


def record_formats(
    load: Load, lines: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DateParser:
    """Upsert the detected formats, warn about tied or missing ones, and return a date parser that applies them.

    The parser also adds the file's `date_format` to each line.
    """
    detected_formats = load.upsert(FILE_FORMATS, detect_file_formats(lines, formats))
    if unclear_count := detected_formats.where("finding != 'clear'").count():
        logger.warning(
            "The date format of %d files is tied or not found; see %s.",
            unclear_count,
            FILE_FORMATS.name,
        )
    format_lookup = load.read(FILE_FORMATS).select("file_name", "date_format")
    when_clauses = " ".join(
        f"WHEN {literal(date_format)} THEN {parse_date('date_text', date_format)}"
        for date_format in formats
    )

    def parse_trade_dates(df: DataFrame) -> DataFrame:
        lines_with_format = look_up(
            df.withColumnRenamed("trade_date", "date_text"),
            format_lookup,
            ["file_name"],
            "left",
            "line_no",
        )
        return with_parsed(
            lines_with_format, trade_date=f"CASE date_format {when_clauses} END"
        )

    return parse_trade_dates


def discover_dates(load: Load, lines: DataFrame) -> DateParser:
    """Store each file's inferred date field order, warn about uncertain ones, and return a parser that applies them."""

    def with_source_columns(df: DataFrame) -> DataFrame:
        raw_lines = df.withColumnRenamed("trade_date", "date_text")
        return raw_lines.selectExpr(
            "*", "'price' AS source", "file_name AS source_file"
        )

    store_date_orders(load, with_source_columns(lines))
    return lambda df: apply_date_orders(load, with_source_columns(df)).drop(
        "source", "source_file"
    )
