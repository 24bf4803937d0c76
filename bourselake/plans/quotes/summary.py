"""Parse market-summary archives into typed quotes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.dates import ISO_DATE, parse_date
from bourselake.functions.numbers import PRICE_TYPE, parse_number
from bourselake.functions.sql import null_safe_isin
from bourselake.functions.text import is_blank, null_if_empty
from bourselake.operators.columns import union_by_name, with_parsed
from bourselake.operators.date_orders import infer_field_orders, with_parsed_date
from bourselake.plans.landing.feed import (
    FEED_ERRORS,
    FILE_COLUMNS,
    Feed,
    Landing,
    define_daily_table,
    build_date_errors,
)
from bourselake.sources.archives import inspect_archives, read_member_lines
from bourselake.sources.byte_ranges import (
    BLOCK_COLUMNS,
    explode_block_lines,
    has_text_blocks,
)
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load

# The pipe-delimited fields that follow the date, in order; extra trailing fields are ignored.
QUOTE_FIELDS = {
    "symbol": "string",
    "sector_code": "int",
    "company": "string",
    "open_price": PRICE_TYPE,
    "high_price": PRICE_TYPE,
    "low_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
    "volume": "bigint",
    "ldcp": PRICE_TYPE,
}
QUOTE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "int",
    "exchange_id": "bigint",
    "market": "string",
    "trade_date": "date",
    **QUOTE_FIELDS,
}
READY_MARKET = define_daily_table("ready_market", QUOTE_COLUMNS)
FUTURES_MARKET = define_daily_table("futures_market", QUOTE_COLUMNS)


class SummaryLayout(NamedTuple):
    """Parsing options: the archive member containing the quotes, its date formats and the futures sector codes.

    If `date_formats` is empty, the date field order is inferred from each file's values.
    """

    member: str = "closing11.lis"
    date_formats: tuple[str, ...] = ("ddMMMyyyy", ISO_DATE)
    futures_codes: tuple[int, ...] = (40, 41)


def _filter_archives(files: DataFrame) -> DataFrame:
    return files.where("feed = 'market_summary'")


def _field_expr(index: int, data_type: str) -> str:
    raw_field = f"get(fields, {index})"
    return (
        null_if_empty(raw_field)
        if data_type == "string"
        else parse_number(raw_field, data_type)
    )


def _split_lines(files: DataFrame, member: str) -> DataFrame:
    if has_text_blocks(files):
        lines = explode_block_lines(
            _filter_archives(files).select(*FILE_COLUMNS, "arrived_at", *BLOCK_COLUMNS)
        )
    else:
        lines = read_member_lines(
            _filter_archives(files).select(*FILE_COLUMNS, "arrived_at", "file_bytes"),
            member,
        )
    return with_parsed(lines, fields=r"split(line, r'\|')")


def _with_trade_date(lines: DataFrame, layout: SummaryLayout) -> DataFrame:
    if layout.date_formats:
        return with_parsed(
            lines, trade_date=parse_date("get(fields, 0)", *layout.date_formats)
        )
    # The lines are read twice, so materialize them to extract each archive only once.
    lines = materialize(lines)
    field_orders = materialize(infer_field_orders(lines, ["file_id"], "get(fields, 0)"))
    return with_parsed_date(
        lines, field_orders, ["file_id"], "get(fields, 0)", "trade_date"
    )


def _parse_closing_lines(files: DataFrame, layout: SummaryLayout) -> DataFrame:
    """Return every line of every closing list with its typed fields, and one row for each unusable archive."""
    fields = (
        f"{_field_expr(index, QUOTE_FIELDS[name])} AS {name}"
        for index, name in enumerate(QUOTE_FIELDS, start=1)
    )
    return (
        _with_trade_date(_split_lines(files, layout.member), layout)
        .selectExpr("*", *fields)
        .selectExpr(
            "*",
            f"IF({null_safe_isin('sector_code', layout.futures_codes)}, 'futures', 'ready') AS market",
        )
    )


def summary_quotes(
    files: DataFrame, layout: SummaryLayout = SummaryLayout()
) -> DataFrame:
    """Return every dated quote in a landing's `contents`, including duplicates, with `file_date` and `arrived_at`."""
    dated_lines = _parse_closing_lines(files, layout).where("trade_date IS NOT NULL")
    return dated_lines.selectExpr(*QUOTE_COLUMNS, "file_date", "arrived_at")


def archive_report(
    files: DataFrame, layout: SummaryLayout = SummaryLayout()
) -> DataFrame:
    """List each summary archive's members and report whether its closing list is readable."""
    archives = _filter_archives(files).selectExpr(
        "file_id", "exchange_id", "file_name", "file_bytes"
    )
    return inspect_archives(archives, layout.member).withColumnRenamed(
        "member_bytes", "closing_bytes"
    )


def build_summary_feed(layout: SummaryLayout = SummaryLayout()) -> Feed:
    """Build a feed that extracts each archive once and routes its lines to their market table or the error table."""

    def route_rows(landing: Landing) -> DataFrame:
        lines = _parse_closing_lines(landing.contents, layout)
        rows = lines.where(f"status != 'ok' OR NOT {is_blank('line')}").selectExpr(
            "*",
            "IF(status = 'ok', 'undated_line', concat('archive_', status)) AS reason",
            f"""CASE WHEN trade_date IS NULL THEN '{FEED_ERRORS.name}'
                     WHEN market = 'ready' THEN '{READY_MARKET.name}'
                     ELSE '{FUTURES_MARKET.name}' END AS table_name""",
        )
        if layout.date_formats:
            return rows
        field_orders = (
            lines.where("status = 'ok'")
            .select(*FILE_COLUMNS, "field_order", "ambiguous")
            .distinct()
        )
        return union_by_name(
            rows,
            build_date_errors(field_orders).selectExpr(
                "*", f"'{FEED_ERRORS.name}' AS table_name"
            ),
        )

    def write_tables(load: Load, landing: Landing) -> None:
        load.distribute(
            route_rows(landing), (READY_MARKET, FUTURES_MARKET, FEED_ERRORS)
        )

    return Feed(
        "market_summary", (READY_MARKET, FUTURES_MARKET), write_tables, route_rows
    )


MARKET_SUMMARY_FEED = build_summary_feed()
