"""Deduplicate overlapping price downloads into one bar per stock and date.

A symbol has at most one bar per date regardless of how often it was downloaded. Downstream per-stock window
partitions are therefore bounded by the number of dates, not by the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from bourselake.functions.dates import ISO_DATE, NAMED_MONTH_DATE, parse_date
from bourselake.functions.numbers import PRICE_TYPE, parse_number
from bourselake.functions.sql import exprs, comma_join, over
from bourselake.operators.columns import with_parsed
from bourselake.operators.joins import left_join_aggregate
from bourselake.operators.keys import get_latest_ids
from bourselake.operators.ranking import first_per_group
from bourselake.operators.shuffles import repartition_by_row_count

BAR_KEY = ("stock_id", "trade_date")
OHLCV_COLUMNS = {
    "open_price": PRICE_TYPE,
    "high_price": PRICE_TYPE,
    "low_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
    "volume": "bigint",
}
TYPED_OHLCV_EXPRS = tuple(
    f"{parse_number(name, data_type)} AS {name}"
    for name, data_type in OHLCV_COLUMNS.items()
)

# A transform that parses the dates of price lines, producing `trade_date` and `date_text` like `with_trade_date`.
DateParser = Callable[[DataFrame], DataFrame]

# Deduplication order: the first line for each bar is kept.
_LATEST_FIRST = "file_name DESC, line_no DESC"
_LINEAGE_EXPRS = ("file_name AS source_file", "line_no AS source_line")


def stock_history_window(frame: str = "") -> str:
    """Return a window clause partitioned by stock and ordered by trade date."""
    return over(["stock_id"], "trade_date", frame)


def build_stock_id_lookup(stocks: DataFrame) -> DataFrame:
    """Map each symbol in the stock master to its id, using the highest id for relisted symbols."""
    return get_latest_ids(stocks.where("symbol IS NOT NULL"), ["symbol"], "stock_id")


def with_trade_date(
    lines: DataFrame, date_formats: Sequence[str] = (NAMED_MONTH_DATE, ISO_DATE)
) -> DataFrame:
    """Parse `trade_date` (null if invalid in every format) and keep the raw string as `date_text`."""
    raw_lines = lines.withColumnRenamed("trade_date", "date_text")
    return with_parsed(raw_lines, trade_date=parse_date("date_text", *date_formats))


def parse_dated_lines(
    lines: DataFrame, date_parser: DateParser = with_trade_date
) -> DataFrame:
    """Parse trade dates and keep the price lines that have a symbol and a valid date."""
    return date_parser(lines).where("symbol IS NOT NULL AND trade_date IS NOT NULL")


def get_latest_bars(
    lines: DataFrame, stocks: DataFrame, date_parser: DateParser = with_trade_date
) -> DataFrame:
    """Return the latest bar per known stock and date: the line with the greatest file name, then line number.

    Lines are deduplicated before the stock lookup, so frequently downloaded symbols do not skew the join and
    OHLCV values are parsed only for the retained lines.
    """
    latest_lines = first_per_group(
        parse_dated_lines(lines, date_parser), ["symbol", "trade_date"], _LATEST_FIRST
    )
    return latest_lines.join(build_stock_id_lookup(stocks), "symbol").selectExpr(
        *BAR_KEY, *TYPED_OHLCV_EXPRS, *_LINEAGE_EXPRS
    )


def get_latest_bars_with_duplicate_counts(
    lines: DataFrame, stocks: DataFrame, date_parser: DateParser = with_trade_date
) -> DataFrame:
    """Return the latest bars, each with its count of superseded or duplicate lines as `beaten_lines`.

    All OHLCV columns pass through the aggregation, so prefer `get_latest_bars` when only some are needed.
    """
    latest_lines = (
        parse_dated_lines(lines, date_parser)
        .groupBy("symbol", "trade_date")
        .agg(
            *exprs(
                f"max(struct(file_name, line_no, {comma_join(OHLCV_COLUMNS)})) AS line",
                "count(*) - 1 AS beaten_lines",
            )
        )
    )
    matched_lines = latest_lines.select("*", "line.*").join(
        build_stock_id_lookup(stocks), "symbol"
    )
    return matched_lines.selectExpr(
        *BAR_KEY, *TYPED_OHLCV_EXPRS, *_LINEAGE_EXPRS, "beaten_lines"
    )


def with_previous_close(
    bars: DataFrame, partition_keys: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Add `ldcp` (last day's closing price): the close of the stock's previous bar, regardless of the date gap."""
    return bars.selectExpr(
        "*", f"lag(close_price) {over(partition_keys, 'trade_date')} AS ldcp"
    )


def build_daily_bars(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the bars that loading these lines would produce, without writing them.

    The lines are counted first to scale the partition count, so per-stock windows get more tasks rather than larger
    ones as the data grows. Because the count is eager, `lines` should come from a stored table.
    """
    return with_previous_close(
        repartition_by_row_count(
            get_latest_bars(lines, stocks), ["stock_id"], lines.count()
        )
    )


def find_rejected_lines(
    lines: DataFrame, stocks: DataFrame, date_parser: DateParser = with_trade_date
) -> DataFrame:
    """Return the distinct rejected lines with their raw values, flagged `unknown_symbol`, `bad_date` or both.

    `copies` is each line's occurrence count. Lines are joined to the small set of symbols missing from the stock
    master rather than to the full master.
    """
    unknown_symbols = (
        lines.select("symbol")
        .distinct()
        .join(stocks, "symbol", "left_anti")
        .selectExpr("*", "true AS unlisted")
    )
    return (
        left_join_aggregate(
            date_parser(lines), unknown_symbols, ["symbol"], spread_by="line_no"
        )
        .selectExpr(
            "file_name",
            "line_no",
            "symbol",
            "date_text AS trade_date",
            *OHLCV_COLUMNS,
            "coalesce(unlisted, symbol IS NULL) AS unknown_symbol",
            "trade_date IS NULL AS bad_date",
        )
        .where("unknown_symbol OR bad_date")
        .groupBy(
            "file_name",
            "line_no",
            "symbol",
            "trade_date",
            *OHLCV_COLUMNS,
            "unknown_symbol",
            "bad_date",
        )
        .agg(*exprs("count(*) AS copies"))
    )
