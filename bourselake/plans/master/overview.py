"""Combine all daily feeds into one row per stock. Each feed is aggregated before it is joined."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bourselake.functions.numbers import TOTAL, total, sum_volume_as_bigint
from bourselake.functions.sql import exprs, literal
from bourselake.functions.text import before_last_hyphen
from bourselake.plans.landing.feed import Landing
from bourselake.plans.off_market.trades import off_market_trades
from bourselake.plans.reports.sections import board_meetings, extract_section_rows
from bourselake.plans.workbooks.analytics import LISTING, index_snapshots
from bourselake.plans.workbooks.sheets import index_weights, open_interest

OFF_MARKET_DAYS = 30


def _get_latest_open_interest(landing: Landing, as_of_expr: str) -> DataFrame:
    """Sum open contracts per stock on the latest date for which its exchange reported open interest."""
    contracts = (
        open_interest(landing.where(f"file_date <= {as_of_expr}"))
        .where("oi_contracts IS NOT NULL AND symbol != ''")
        .groupBy(*LISTING)
        .agg(
            *exprs(
                "max(struct(file_date, arrived_at, file_id, row_no, oi_contracts)) AS last"
            )
        )
        .selectExpr(*LISTING, "last.file_date", "last.oi_contracts")
    )
    latest_dates = contracts.groupBy("exchange_id").agg(
        *exprs("max(file_date) AS file_date")
    )
    return (
        contracts.join(latest_dates, ["exchange_id", "file_date"])
        .groupBy(*exprs("exchange_id", f"{before_last_hyphen('symbol')} AS symbol"))
        .agg(*exprs(f"{sum_volume_as_bigint('oi_contracts')} AS oi_contracts"))
    )


def get_stocks_as_of(
    as_of_date: date,
    bars: DataFrame,
    stocks: DataFrame,
    industries: DataFrame,
    landing: Landing,
) -> DataFrame:
    """Return a point-in-time snapshot of each stock priced on or before `as_of_date`, ignoring later data.

    The columns are its last close and market capitalisation, its weight in its exchange's latest index, the open
    interest in its futures, the value traded off market in the last `OFF_MARKET_DAYS` days, and its next announced
    meeting. Feeds are left-joined on exchange and symbol, so a feed's value is null for stocks missing from it.
    """
    as_of_expr = literal(as_of_date)
    latest_closes = (
        bars.where(f"close_price > 0 AND trade_date <= {as_of_expr}")
        .groupBy("stock_id")
        .agg(
            *exprs(
                "max(trade_date) AS close_date",
                "max_by(close_price, trade_date) AS close_price",
            )
        )
    )
    weights = index_snapshots(
        index_weights(landing).where(f"index_date <= {as_of_expr}")
    ).where("next_date IS NULL")
    off_market_totals = (
        off_market_trades(landing.contents)
        .where(
            f"datediff({as_of_expr}, trade_date) BETWEEN 0 AND {OFF_MARKET_DAYS - 1}"
        )
        .groupBy(*LISTING)
        .agg(*exprs(f"{total('trade_value')} AS off_market_value"))
    )
    next_meetings = (
        board_meetings(extract_section_rows(landing))
        .where(
            f"report_date <= {as_of_expr} AND date(meeting_at) > {as_of_expr} AND symbol != ''"
        )
        .groupBy(*LISTING)
        .agg(*exprs("min(meeting_at) AS next_meeting"))
    )
    overview = latest_closes.join(stocks, "stock_id").join(
        industries.select("industry_id", "exchange_id"), "industry_id", "left"
    )
    for feed in (
        weights,
        _get_latest_open_interest(landing, as_of_expr),
        off_market_totals,
        next_meetings,
    ):
        overview = overview.join(feed, list(LISTING), "left")
    return overview.selectExpr(
        "stock_id",
        "symbol",
        "exchange_id",
        "close_date",
        "close_price",
        f"CAST(close_price * CAST(IF(facts.shares > 0, facts.shares, NULL) AS decimal(19)) AS {TOTAL}) AS market_cap",
        "index_weight",
        "oi_contracts",
        "off_market_value",
        "next_meeting",
    )
