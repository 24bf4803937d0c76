"""Build fact tables from five daily tables, linking each row to a known exchange and stock."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.numbers import sum_volume_as_decimal
from bourselake.functions.sql import comma_join
from bourselake.functions.text import before_last_hyphen, trimmed
from bourselake.operators.columns import union_by_name
from bourselake.operators.joins import broadcast_if_small, look_up
from bourselake.plans.landing.feed import Landing, define_daily_table
from bourselake.plans.off_market.trades import (
    BROKER_TRADES,
    CROSS_TRADES,
    off_market_trades,
)
from bourselake.plans.prices.bars import build_stock_id_lookup
from bourselake.plans.quotes.summary import (
    FUTURES_MARKET,
    SummaryLayout,
    summary_quotes,
)
from bourselake.plans.workbooks.sheets import (
    INDEX_WEIGHTS,
    OPEN_INTEREST,
    index_weights,
    open_interest,
)
from bourselake.session import run_concurrently
from bourselake.storage.ledger import MetricsRecorder, uncounted
from bourselake.storage.warehouse import Load, Snapshot, Table

# Columns shared by all fact tables and the quarantine table.
_COMMON_COLUMNS = {
    "file_id": "bigint",
    "source_position": "int",
    "exchange_id": "bigint",
    "fact_date": "date",
    "quantity": "bigint",
    "stock_symbol": "string",
    "stock_id": "bigint",
}
_FACT_TABLES = {
    source.name: define_daily_table(
        f"{source.name}_fact", {**source.columns, **_COMMON_COLUMNS}
    )
    for source in (
        FUTURES_MARKET,
        BROKER_TRADES,
        CROSS_TRADES,
        OPEN_INTEREST,
        INDEX_WEIGHTS,
    )
}
FACT_TABLES = tuple(_FACT_TABLES.values())
LEDGER_ENTRIES = tuple(_FACT_TABLES)
QUARANTINED_FACTS = define_daily_table(
    "quarantined_daily_facts",
    {
        "source_table": "string",
        **_COMMON_COLUMNS,
        "outcome": "string",
        "record": "string",
    },
)


class _FactSource(NamedTuple):
    """A reader's output, its daily tables, and the SQL expressions for the source table name and common columns."""

    rows: DataFrame
    tables: tuple[Table, ...]
    source_table: str
    source_position: str
    fact_date: str
    quantity: str
    stock_symbol: str


def _build_fact_sources(landing: Landing, layout: SummaryLayout) -> list[_FactSource]:
    symbol = trimmed("symbol")
    underlying = before_last_hyphen(trimmed("symbol"))
    futures = summary_quotes(landing.contents, layout).where("market = 'futures'")
    trades = off_market_trades(landing.contents)
    interest = open_interest(landing)
    weights = index_weights(landing)
    trade_tables = (BROKER_TRADES, CROSS_TRADES)
    return [
        _FactSource(
            futures,
            (FUTURES_MARKET,),
            "'futures_market'",
            "line_no",
            "trade_date",
            "volume",
            underlying,
        ),
        _FactSource(
            trades,
            trade_tables,
            "trade_kind || '_trades'",
            "line_no",
            "trade_date",
            "turnover",
            symbol,
        ),
        _FactSource(
            interest,
            (OPEN_INTEREST,),
            "'open_interest'",
            "row_no",
            "file_date",
            "oi_volume",
            underlying,
        ),
        _FactSource(
            weights,
            (INDEX_WEIGHTS,),
            "'index_weights'",
            "row_no",
            "index_date",
            "ordinary_shares",
            symbol,
        ),
    ]


def _count_rows_read(
    df: DataFrame, source: _FactSource, count: MetricsRecorder
) -> DataFrame:
    for table in source.tables:
        df = count(df, table.name, rows_read=f"count_if(source_table = '{table.name}')")
    return df


def _count_rows_written(
    df: DataFrame, source: _FactSource, count: MetricsRecorder
) -> DataFrame:
    for table in source.tables:
        is_fact = f"table_name = '{_FACT_TABLES[table.name].name}'"
        df = count(
            df,
            table.name,
            rows_stored=f"count_if({is_fact})",
            rows_quarantined=f"count_if(table_name = '{QUARANTINED_FACTS.name}' AND source_table = '{table.name}')",
            stored_quantity=sum_volume_as_decimal(f"IF({is_fact}, quantity, NULL)"),
        )
    return df


def _store_facts(
    load: Load,
    source: _FactSource,
    stocks: DataFrame,
    exchanges: DataFrame,
    count: MetricsRecorder,
) -> None:
    common_exprs = (f"{getattr(source, name)} AS {name}" for name in source._fields[2:])
    record_columns = comma_join(
        dict.fromkeys(name for table in source.tables for name in table.columns)
    )
    known_exchanges = broadcast_if_small(
        exchanges.selectExpr("exchange_id", "true AS registered").distinct()
    )
    validated = (
        _count_rows_read(source.rows.selectExpr("*", *common_exprs), source, count)
        .join(known_exchanges, "exchange_id", "left")
        .transform(
            look_up,
            build_stock_id_lookup(stocks).toDF("stock_symbol", "stock_id"),
            ["stock_symbol"],
            "left",
            "*",
        )
        .selectExpr(
            "*",
            """CASE WHEN registered IS NULL THEN 'unknown_exchange'
                    WHEN fact_date IS NULL THEN 'no_date'
                    WHEN stock_id IS NULL THEN 'unknown_stock' END AS outcome""",
            f"IF(outcome IS NULL, source_table || '_fact', '{QUARANTINED_FACTS.name}') AS table_name",
            f"IF(outcome IS NULL, NULL, to_json(struct({record_columns}))) AS record",
        )
    )
    target_tables = (
        *(_FACT_TABLES[table.name] for table in source.tables),
        QUARANTINED_FACTS,
    )
    load.distribute(
        validated, target_tables, lambda df: _count_rows_written(df, source, count)
    )


def load_daily_facts(
    load: Load,
    landing: Landing,
    stocks: DataFrame,
    exchanges: DataFrame,
    layout: SummaryLayout = SummaryLayout(),
    count: MetricsRecorder = uncounted,
) -> None:
    """Load the files' facts, replacing their previous rows, and quarantine invalid rows with a reason.

    A futures contract maps to the stock whose symbol precedes its last hyphen. Reloading files after the missing
    master data has been added moves their quarantined rows into the fact tables.
    """
    load.delete_from(
        (*FACT_TABLES, QUARANTINED_FACTS), landing.files.select("file_date", "file_id")
    )
    sources = _build_fact_sources(landing, layout)
    run_concurrently(
        load.spark,
        *(
            partial(_store_facts, load, source, stocks, exchanges, count)
            for source in sources
        ),
    )


def read_fact_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return all facts (`outcome` = 'stored') and quarantined rows, with their source daily table as `table_name`."""
    return union_by_name(
        snapshot.read(QUARANTINED_FACTS).selectExpr(
            "source_table AS table_name", *_COMMON_COLUMNS, "outcome"
        ),
        *(
            snapshot.read(table).selectExpr(
                f"'{name}' AS table_name", *_COMMON_COLUMNS, "'stored' AS outcome"
            )
            for name, table in _FACT_TABLES.items()
        ),
    )
