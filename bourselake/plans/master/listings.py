"""Add newly traded symbols to the stock master."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs
from bourselake.operators.keys import get_latest_ids
from bourselake.sources.tables import SOURCE_TABLES
from bourselake.storage.dimensions import extend_dimension
from bourselake.storage.warehouse import Load, Table

STOCK_MASTER = Table(
    "stocks", {**SOURCE_TABLES["stocks"], "first_seen": "date"}, key=("stock_id",)
)


def add_new_listings(
    load: Load, quotes: DataFrame, stocks: DataFrame, industries: DataFrame
) -> None:
    """Insert an active stock for each ready-market symbol missing from the master, which is seeded from `stocks`.

    Name and industry come from the symbol's latest quote, with ties broken by the lowest exchange id.
    """
    attributes_expr = (
        "struct(company AS stock_name, exchange_id, sector_code AS industry_code)"
    )
    latest_expr = f"min_by({attributes_expr}, (-unix_date(trade_date), exchange_id))"
    traded_symbols = (
        quotes.where("market = 'ready' AND sector_code IS NOT NULL")
        .groupBy("symbol")
        .agg(*exprs("min(trade_date) AS first_seen", f"{latest_expr} AS latest"))
        .selectExpr("symbol", "first_seen", "latest.*", "1 AS stock_status")
    )
    industry_keys = ["exchange_id", "industry_code"]
    candidates = traded_symbols.join(
        get_latest_ids(industries, industry_keys, "industry_id"), industry_keys, "left"
    )
    extend_dimension(load, STOCK_MASTER, stocks, candidates, ["symbol"])
