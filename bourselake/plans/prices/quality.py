"""Data quality checks on price downloads: invalid values, conflicting bars, unknown symbols and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.bitsets import bitmap_agg, bitmap_word_index
from bourselake.functions.dates import month_index, month_start
from bourselake.functions.sql import exprs, comma_join
from bourselake.functions.text import ascii_upper, trimmed
from bourselake.operators.keys import get_latest_ids
from bourselake.plans.prices.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    TYPED_OHLCV_EXPRS,
    parse_dated_lines,
    stock_history_window,
    build_stock_id_lookup,
    with_trade_date,
)
from bourselake.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def find_unknown_symbols(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count the lines and files for each symbol missing from the stock master, and suggest a likely match.

    The suggestion is the stock whose symbol differs only in padding or case.
    """
    normalized_symbol = ascii_upper(trimmed("symbol"))
    suggestions = get_latest_ids(
        stocks, [f"{normalized_symbol} AS loose_symbol"], "stock_id"
    )
    return (
        lines.groupBy(*exprs("symbol", "file_name", bitmap_word_index("line_no")))
        .agg(*exprs(f"bit_count({bitmap_agg('line_no')}) AS line_count"))
        .groupBy("symbol")
        .agg(
            *exprs(
                "sum(line_count) AS line_count",
                "count(DISTINCT file_name) AS file_count",
            )
        )
        .join(stocks.select("symbol"), "symbol", "left_anti")
        .join(suggestions, F.expr(f"{normalized_symbol} = loose_symbol"), "left")
        .selectExpr(
            "symbol", "line_count", "file_count", "stock_id AS suggested_stock_id"
        )
    )


def check_file_quality(lines: DataFrame) -> DataFrame:
    """Report each file's date range and count lines with invalid or duplicate dates and missing or out-of-range values.

    A line delivered twice is counted once. Lines and dates are counted with bitmaps to avoid shuffling raw lines.
    """
    checks = {
        "line_count": "true",
        "bad_dates": "trade_date IS NULL",
        "missing_figures": " OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS),
        "close_outside_range": """low_price IS NOT NULL AND high_price IS NOT NULL
                                  AND (close_price < low_price OR close_price > high_price)""",
    }
    date_range = ("min(first_date) AS first_date", "max(last_date) AS last_date")
    return (
        with_trade_date(lines)
        .selectExpr(
            "file_name",
            "line_no",
            "trade_date",
            "unix_date(trade_date) AS day_no",
            *TYPED_OHLCV_EXPRS,
        )
        .groupBy(
            *exprs(
                "file_name",
                f"{bitmap_word_index('day_no')} AS day_word",
                bitmap_word_index("line_no"),
            )
        )
        .agg(
            *exprs(
                "min(trade_date) AS first_date",
                "max(trade_date) AS last_date",
                f"{bitmap_agg('day_no')} AS days",
                *(
                    f"bit_count({bitmap_agg('line_no', condition)}) AS {name}"
                    for name, condition in checks.items()
                ),
            )
        )
        .groupBy("file_name", "day_word")
        .agg(
            *exprs(
                *date_range,
                "bit_count(bit_or(days)) AS dates",
                *(f"sum({name}) AS {name}" for name in checks),
            )
        )
        .groupBy("file_name")
        .agg(
            *exprs(
                *date_range, *(f"sum({name}) AS {name}" for name in ("dates", *checks))
            )
        )
        .selectExpr(
            "file_name",
            "line_count",
            "first_date",
            "last_date",
            "bad_dates",
            "line_count - bad_dates - dates AS repeated_dates",
            "missing_figures",
            "close_outside_range",
        )
    )


def find_bar_conflicts(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find the dates on which a known stock has conflicting OHLCV values, and report which file takes precedence.

    Nearly all duplicates are exact copies, so only dates whose raw values differ are parsed and compared.
    """
    key_columns = ["symbol", "trade_date"]
    dated_lines = parse_dated_lines(lines)
    raw_hash = (
        "xxhash64("
        + comma_join(f"coalesce({name}, '')" for name in OHLCV_COLUMNS)
        + ")"
    )
    hash_checks = dated_lines.groupBy(*key_columns).agg(
        *exprs(f"min({raw_hash}) < max({raw_hash}) AS differs")
    )
    # Materialize the candidate keys so Spark knows how small they are and can join without shuffling the lines.
    candidate_keys = materialize(hash_checks.where("differs").select(*key_columns))
    summary_aggs = {
        "line_count": "sum(line_count)",
        "version_count": "count(*)",
        "min_close": "min(close_price)",
        "max_close": "max(close_price)",
        "winning_file": "max(file_name)",
    }
    return (
        dated_lines.join(candidate_keys, key_columns, "left_semi")
        .selectExpr(*key_columns, "file_name", "line_no", *TYPED_OHLCV_EXPRS)
        .groupBy(*key_columns, *OHLCV_COLUMNS)
        .agg(
            *exprs(
                "count(DISTINCT file_name, line_no) AS line_count",
                "max(file_name) AS file_name",
            )
        )
        .groupBy(*key_columns)
        .agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in summary_aggs.items())
            )
        )
        .where("version_count > 1")
        .join(build_stock_id_lookup(stocks), "symbol")
        .selectExpr(*BAR_KEY, *summary_aggs)
    )


def find_history_gaps(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find runs of missing trading days between a stock's bars; a trading day is a date with a bar for any stock."""
    bars = (
        parse_dated_lines(lines)
        .select("symbol", "trade_date")
        .distinct()
        .join(build_stock_id_lookup(stocks), "symbol")
    )
    # Safe to broadcast: one row of at most 31 dates per month, regardless of input size.
    calendar = bars.groupBy(*exprs(f"{month_index('trade_date')} AS month")).agg(
        *exprs("collect_set(trade_date) AS trading_days")
    )
    months_between = (
        f"sequence({month_index('previous_date + 1')}, {month_index('trade_date - 1')})"
    )
    return (
        bars.selectExpr(
            *BAR_KEY, f"lag(trade_date) {stock_history_window()} AS previous_date"
        )
        .where("datediff(trade_date, previous_date) > 1")
        .selectExpr("*", f"explode({months_between}) AS month_between")
        # A null-safe join adds no IS NOT NULL filter to either side, so both reuse the same shuffle of the bars.
        .join(F.broadcast(calendar), F.expr("month_between <=> month"))
        .selectExpr("*", "explode(trading_days) AS missing")
        .where("missing > previous_date AND missing < trade_date")
        .groupBy(*BAR_KEY)
        .agg(
            *exprs(
                "min(missing) AS gap_start",
                "max(missing) AS gap_end",
                "int(count(*)) AS missing_days",
            )
        )
        .drop("trade_date")
    )


def estimate_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct symbol and bar counts per month, per year and overall (`all`) with HyperLogLog sketches.

    Sketches are built once per month, then merged for the longer periods.
    """
    hash_exprs = {
        "symbol_estimate": "xxhash64(symbol)",
        "bar_estimate": "xxhash64(symbol, trade_date)",
    }
    sketches = (
        parse_dated_lines(lines)
        .groupBy(*exprs(f"{month_start('trade_date')} AS month"))
        .agg(
            *exprs(
                "count(*) AS row_count",
                *(
                    f"hll_sketch_agg({hash_expr}, {_HLL_LG_CONFIG_K}) AS {name}"
                    for name, hash_expr in hash_exprs.items()
                ),
            )
        )
    )
    return (
        sketches.selectExpr(
            "*",
            "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period",
        )
        .groupBy("period")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                *(
                    f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
                    for name in hash_exprs
                ),
            )
        )
    )
