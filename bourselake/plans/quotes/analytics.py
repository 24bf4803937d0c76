"""Analytics on current quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.numbers import (
    PRICE_TYPE,
    safe_divide,
    sum_or_zero,
    sum_volume_as_bigint,
)
from bourselake.functions.sql import CUMULATIVE_FRAME, UNBOUNDED_FRAME, exprs, over
from bourselake.functions.text import trimmed
from bourselake.operators.ranking import top_n_per_group
from bourselake.plans.prices.bars import BAR_KEY, build_stock_id_lookup
from bourselake.plans.quotes.current import QUOTE

MARKET_DAY_KEY = ("exchange_id", "trade_date")


def get_ready_quotes_with_change(quotes: DataFrame) -> DataFrame:
    """Return the ready-market quotes whose close and reported previous close (`ldcp`) are both positive."""
    return quotes.where("market = 'ready' AND close_price > 0 AND ldcp > 0")


def find_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers, losers and most active symbols per exchange and day, breaking ties by ascending symbol."""
    change_pct = (
        f"try_cast(round((close_price - ldcp) / ldcp, 6) * 100 AS {PRICE_TYPE})"
    )
    # Only a gain can overflow the column type, so a null change ranks first among the gainers.
    mover_list = "CASE WHEN change_pct > 0 OR change_pct IS NULL THEN 'gainers' WHEN change_pct < 0 THEN 'losers' END"
    candidates = (
        get_ready_quotes_with_change(quotes)
        .where("volume > 0")
        .selectExpr(*QUOTE, "close_price", "volume", f"{change_pct} AS change_pct")
        .selectExpr(
            "*",
            f"stack(2, {mover_list}, abs(change_pct), NULL, 'most_active', NULL, volume) AS (list_name, move, shares)",
        )
        .where("list_name IS NOT NULL")
    )
    order_by = "move DESC NULLS FIRST, shares DESC, symbol"
    ranked = top_n_per_group(
        candidates, [*MARKET_DAY_KEY, "list_name"], order_by, top_n, "list_rank"
    )
    return ranked.selectExpr(
        *MARKET_DAY_KEY,
        "list_name",
        "list_rank",
        "symbol",
        "close_price",
        "change_pct",
        "volume",
    )


def compute_market_breadth(quotes: DataFrame) -> DataFrame:
    """Count each day's advancing and declining symbols, with the traded value and the advance-decline line."""
    daily_breadth = (
        get_ready_quotes_with_change(quotes)
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            *exprs(
                "count_if(close_price > ldcp) AS advancers",
                "count_if(close_price < ldcp) AS decliners",
                "count_if(close_price = ldcp) AS unchanged",
                f"{sum_volume_as_bigint('greatest(volume, 0)')} AS traded_volume",
                f"{sum_or_zero('close_price * greatest(volume, 0)')} AS traded_value",
            )
        )
    )
    return daily_breadth.selectExpr(
        "*",
        f"sum(advancers - decliners) {over(['exchange_id'], 'trade_date', CUMULATIVE_FRAME)} AS advance_decline_line",
    )


def build_listing_periods(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ready-market symbol's company name and sector.

    `valid_to` is exclusive and equals the next period's `valid_from`; it is null for the latest period.
    """
    listing_key = ("exchange_id", "symbol")
    listing_window = over(listing_key, "trade_date")
    return (
        quotes.where(
            "market = 'ready' AND company IS NOT NULL AND sector_code IS NOT NULL"
        )
        .selectExpr(
            *QUOTE, f"struct({trimmed('company')} AS company, sector_code) AS details"
        )
        .selectExpr(
            "*",
            f"details IS DISTINCT FROM lag(details) {listing_window} AS starts_period",
            f"row_number() {listing_window} AS day_no",
            f"count(*) {over(listing_key, 'trade_date', UNBOUNDED_FRAME)} AS day_count",
        )
        .where("starts_period")
        .selectExpr(
            *listing_key,
            "trade_date AS valid_from",
            f"lead(trade_date) {listing_window} AS valid_to",
            "details.*",
            f"coalesce(lead(day_no) {listing_window}, day_count + 1) - day_no AS quote_days",
        )
    )


def compute_futures_basis(quotes: DataFrame) -> DataFrame:
    """Compute the basis between each futures close and its underlying's same-day ready-market close.

    The underlying is the part of the contract symbol before the last hyphen. A stock and its few contracts share
    a window partition, which avoids a self-join and computes the quotes only once.
    """
    underlying = (
        r"IF(contains(symbol, '-'), regexp_replace(symbol, r'-[^-]*\z', ''), NULL)"
    )
    underlying_window = (
        "OVER (PARTITION BY exchange_id, trade_date, coalesce(underlying, symbol))"
    )
    ready_close = f"IF(underlying IS NULL, NULL, max(IF(market = 'ready', close_price, NULL)) {underlying_window})"
    return (
        quotes.selectExpr(
            *QUOTE,
            "market",
            "close_price",
            f"IF(market = 'ready', symbol, {underlying}) AS underlying",
        )
        .selectExpr("*", f"{ready_close} AS ready_close")
        .where("market = 'futures'")
        .selectExpr(
            *QUOTE,
            "underlying",
            "close_price AS futures_close",
            "ready_close",
            f"IF(close_price > 0 AND ready_close > 0, CAST(close_price - ready_close AS {PRICE_TYPE}), NULL) AS basis",
        )
        .selectExpr("*", f"{safe_divide('basis', 'ready_close')} AS basis_ratio")
    )


def reconcile_with_history(
    quotes: DataFrame, bars: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Count ready-market quotes with an unknown symbol, a missing bar or mismatched values, per exchange and day."""
    compared_columns = {
        "close_differs": "close_price",
        "volume_differs": "volume",
        "ldcp_differs": "ldcp",
    }
    return (
        quotes.where("market = 'ready'")
        .join(build_stock_id_lookup(stocks), "symbol", "left")
        .join(
            bars.selectExpr(*BAR_KEY, "struct(close_price, volume, ldcp) AS bar"),
            list(BAR_KEY),
            "left",
        )
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            *exprs(
                "count(*) AS quote_count",
                "count_if(stock_id IS NULL) AS unknown_symbols",
                "count(stock_id) - count(bar) AS missing_bars",
                "count(bar) AS matched_bars",
                *(
                    f"count_if(bar IS NOT NULL AND {column} IS DISTINCT FROM bar.{column}) AS {name}"
                    for name, column in compared_columns.items()
                ),
            )
        )
    )
