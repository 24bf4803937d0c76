"""Parse the daily off-market files, each of which contains a broker trade table and a cross trade table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.dates import parse_date
from bourselake.functions.numbers import MONEY_TYPE, PRICE_TYPE, parse_number
from bourselake.functions.sql import exprs, literal
from bourselake.functions.text import (
    ascii_upper,
    split_csv_line,
    is_blank,
    null_if_empty,
    split_lines,
    trimmed,
)
from bourselake.operators.columns import with_parsed
from bourselake.operators.joins import left_join_aggregate
from bourselake.plans.landing.feed import (
    FEED_ERRORS,
    FILE_COLUMNS,
    Feed,
    Landing,
    define_daily_table,
)
from bourselake.sources.byte_ranges import explode_block_lines, has_text_blocks
from bourselake.storage.warehouse import Load

# CSV fields shared by both tables, in file order.
TRADE_FIELDS = (
    "trade_date",
    "settlement_date",
    "member_code",
    "symbol",
    "company",
    "turnover",
    "rate",
    "trade_value",
)

NUMERIC_COLUMNS = {"turnover": "bigint", "rate": PRICE_TYPE, "trade_value": MONEY_TYPE}
_LEADING_COLUMNS = {
    "file_id": "bigint",
    "line_no": "int",
    "exchange_id": "bigint",
    "trade_date": "date",
    "settlement_date": "date",
}
_TRAILING_COLUMNS = {"symbol": "string", "company": "string", **NUMERIC_COLUMNS}

BROKER_TRADES = define_daily_table(
    "broker_trades",
    {**_LEADING_COLUMNS, "buyer": "string", "seller": "string", **_TRAILING_COLUMNS},
)
CROSS_TRADES = define_daily_table(
    "cross_trades", {**_LEADING_COLUMNS, "member_code": "string", **_TRAILING_COLUMNS}
)


class TradeLayout(NamedTuple):
    """File layout: preamble line count, first field of the banner line separating the tables, and date formats."""

    preamble_lines: int = 4
    banner: str = "CROSS"
    date_formats: tuple[str, ...] = ("dd-MMM-yy",)


def _field_expr(name: str) -> str:
    return f"get(fields, {TRADE_FIELDS.index(name)})"


def _first_banner_line_expr(layout: TradeLayout) -> str:
    """Return an expression for the line number of a block's first banner, or null if the block has none."""
    first_field = trimmed(f"get({split_csv_line('line')}, 0)")
    banner = literal(layout.banner)
    after_preamble = f"first_line + place > {layout.preamble_lines}"
    is_banner = (
        f"{after_preamble} AND contains(line, {banner}) AND {first_field} = {banner}"
    )
    line_numbers = f"transform({split_lines('text')}, (line, place) -> IF({is_banner}, first_line + place, NULL))"
    return f"IF(contains(text, {banner}), array_min({line_numbers}), NULL)"


def _read_lines_with_banner(files: DataFrame, layout: TradeLayout) -> DataFrame:
    """Return each line with its file's `banner_line`, which is null if the file has no banner.

    The banner is located before the lines are exploded. For a file held in a single row, this needs no shuffle.
    For a file split into blocks, the minimum banner line across its blocks is joined back to each block.
    """
    if has_text_blocks(files):
        banners = files.groupBy("file_id").agg(
            *exprs(f"min({_first_banner_line_expr(layout)}) AS banner_line")
        )
        blocks = left_join_aggregate(
            files, banners, ["file_id"], spread_by="first_line"
        )
    else:
        whole_files = files.selectExpr(
            "*", "1 AS first_line", "string(file_bytes) AS text"
        )
        blocks = with_parsed(whole_files, banner_line=_first_banner_line_expr(layout))
    return explode_block_lines(
        blocks.select(*FILE_COLUMNS, "banner_line", "first_line", "text")
    )


def _parse_trade_lines(files: DataFrame, layout: TradeLayout) -> DataFrame:
    """Parse each non-blank line after the preamble into typed fields and a `trade_kind` (broker or cross)."""
    # For broker trades, the member field has the format "(+) BUYER (-) SELLER".
    member_parts = f"split({_field_expr('member_code')}, ' ')"
    return (
        _read_lines_with_banner(files.where("feed = 'off_market'"), layout)
        .where(f"line_no > {layout.preamble_lines} AND NOT {is_blank('line')}")
        .transform(with_parsed, fields=split_csv_line("line"))
        .transform(
            with_parsed,
            trade_date=parse_date(_field_expr("trade_date"), *layout.date_formats),
        )
        .selectExpr(
            *FILE_COLUMNS,
            "line_no",
            "line",
            "trade_date",
            f"line_no <=> banner_line OR {ascii_upper(trimmed(_field_expr('trade_date')))} = 'DATE' AS is_heading",
            "IF(banner_line <= line_no, 'cross', 'broker') AS trade_kind",
            f"{parse_date(_field_expr('settlement_date'), *layout.date_formats)} AS settlement_date",
            f"{null_if_empty(f'get({member_parts}, 1)')} AS buyer",
            f"{null_if_empty(f'get({member_parts}, 3)')} AS seller",
            *(
                f"{null_if_empty(_field_expr(name))} AS {name}"
                for name in ("member_code", "symbol", "company")
            ),
            *(
                f"{parse_number(_field_expr(name), data_type)} AS {name}"
                for name, data_type in NUMERIC_COLUMNS.items()
            ),
        )
    )


def off_market_trades(
    files: DataFrame, layout: TradeLayout = TradeLayout()
) -> DataFrame:
    """Return every trade with a valid trade date in a landing's `contents`, including duplicates.

    Depending on `trade_kind`, a trade has a `buyer` and a `seller` (broker) or a `member_code` (cross).
    """
    return (
        _parse_trade_lines(files, layout)
        .where("trade_date IS NOT NULL")
        .drop("line", "is_heading")
    )


def build_off_market_feed(layout: TradeLayout = TradeLayout()) -> Feed:
    """Build a feed that parses each file once and routes its lines to the broker trade, cross trade or error table."""

    def route_lines(landing: Landing) -> DataFrame:
        return (
            _parse_trade_lines(landing.contents, layout)
            .where("trade_date IS NOT NULL OR NOT is_heading")
            .selectExpr(
                "*",
                "'undated_line' AS reason",
                f"""CASE WHEN trade_date IS NULL THEN '{FEED_ERRORS.name}'
                     WHEN trade_kind = 'broker' THEN '{BROKER_TRADES.name}'
                     ELSE '{CROSS_TRADES.name}' END AS table_name""",
            )
        )

    def write_tables(load: Load, landing: Landing) -> None:
        load.distribute(
            route_lines(landing), (BROKER_TRADES, CROSS_TRADES, FEED_ERRORS)
        )

    return Feed("off_market", (BROKER_TRADES, CROSS_TRADES), write_tables, route_lines)


OFF_MARKET_FEED = build_off_market_feed()
