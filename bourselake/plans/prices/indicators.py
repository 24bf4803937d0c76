"""Per-stock technical indicators, computed from bars with a positive close price."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bourselake.functions.dates import month_start
from bourselake.functions.numbers import PRICE_TYPE, price_return, sum_volume_as_bigint
from bourselake.functions.sql import CUMULATIVE_FRAME, UNBOUNDED_FRAME, exprs, over
from bourselake.functions.windows import rolling_extreme
from bourselake.operators.columns import to_ddl
from bourselake.plans.prices.bars import BAR_KEY, stock_history_window

TRADING_DAYS_PER_YEAR = 252
SMA_PERIODS = (20, 50)
VOLATILITY_PERIOD = 20
RANGE_DAYS = 365
EMA_PERIODS = (12, 26)
RSI_PERIOD = 14

# Batch this many consecutive stock ids per Python UDF call, since the call overhead exceeds the work for one stock.
_STOCKS_PER_CALL = 16


def filter_valid_closes(bars: DataFrame) -> DataFrame:
    """Keep the bars with a positive close price."""
    return bars.where("close_price > 0")


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate bars by calendar month; `monthly_return` is null if the previous month has no bar."""
    monthly_bars = (
        filter_valid_closes(bars)
        .groupBy(*exprs("stock_id", f"{month_start('trade_date')} AS month_start"))
        .agg(
            *exprs(
                "min_by(open_price, trade_date) FILTER (WHERE open_price > 0) AS open_price",
                "max(high_price) FILTER (WHERE high_price > 0) AS high_price",
                "min(low_price) FILTER (WHERE low_price > 0) AS low_price",
                "max_by(close_price, trade_date) AS close_price",
                f"{sum_volume_as_bigint('greatest(volume, 0)')} AS volume",
                "count(*) AS bar_count",
            )
        )
    )
    month_window = over(["stock_id"], "month_start")
    previous_close = f"IF(lag(month_start) {month_window} = add_months(month_start, -1), lag(close_price) {month_window}, NULL)"
    return monthly_bars.selectExpr(
        "*", f"{price_return('close_price', previous_close)} AS monthly_return"
    )


def compute_rolling_indicators(bars: DataFrame) -> DataFrame:
    """Compute the daily return, moving averages, annualised volatility and 52-week range for each bar.

    Moving averages use the difference of two exact running sums, so their cost does not grow with the window size.
    """
    running_totals = filter_valid_closes(bars).selectExpr(
        *BAR_KEY,
        "close_price",
        f"{price_return('close_price', f'lag(close_price) {stock_history_window()}')} AS daily_return",
        f"row_number() {stock_history_window()} AS bar_no",
        f"sum(close_price) {stock_history_window(CUMULATIVE_FRAME)} AS close_sum",
    )
    sma_exprs = (
        f"IF(bar_no >= {n}, double(close_sum - lag(close_sum, {n}, 0) {stock_history_window()}) / {n}, NULL) AS sma_{n}"
        for n in SMA_PERIODS
    )
    volatility_window = stock_history_window(f"ROWS {VOLATILITY_PERIOD - 1} PRECEDING")
    volatility_expr = (
        f"stddev_samp(daily_return) {volatility_window} * sqrt({TRADING_DAYS_PER_YEAR})"
    )
    return running_totals.selectExpr(
        *BAR_KEY,
        "close_price",
        "daily_return",
        *sma_exprs,
        f"IF(bar_no > {VOLATILITY_PERIOD}, {volatility_expr}, NULL) AS volatility_{VOLATILITY_PERIOD}",
    ).selectExpr(
        "*",
        f"{rolling_extreme('max', 'close_price', ['stock_id'], 'trade_date', RANGE_DAYS)} AS high_52w",
        f"{rolling_extreme('min', 'close_price', ['stock_id'], 'trade_date', RANGE_DAYS)} AS low_52w",
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown from its running peak, with the peak, trough and recovery dates."""
    drawdowns = (
        filter_valid_closes(bars)
        .selectExpr(
            *BAR_KEY,
            "close_price",
            f"max(close_price) {stock_history_window(CUMULATIVE_FRAME)} AS peak",
        )
        .selectExpr(
            "*",
            f"max(IF(close_price = peak, trade_date, NULL)) {stock_history_window(CUMULATIVE_FRAME)} AS peak_date",
            f"CAST(round((peak - close_price) / peak, 4) AS {PRICE_TYPE}) AS drawdown",
        )
    )
    max_drawdown_expr = f"min(struct(-drawdown, trade_date, peak, peak_date)) {stock_history_window(UNBOUNDED_FRAME)} AS worst"
    date_exprs = {
        "peak_date": "max(worst.peak_date)",
        "trough_date": "max(worst.trade_date)",
        "recovery_date": "min(trade_date) FILTER (WHERE trade_date > worst.trade_date AND close_price >= worst.peak)",
    }
    return (
        drawdowns.selectExpr("*", max_drawdown_expr)
        .groupBy("stock_id")
        .agg(
            *exprs(
                "max(drawdown) AS max_drawdown",
                *(
                    f"IF(max(drawdown) > 0, {date_expr}, NULL) AS {name}"
                    for name, date_expr in date_exprs.items()
                ),
            )
        )
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Return the exponential moving average with smoothing factor `alpha`, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _compute_rsi(closes: np.ndarray) -> np.ndarray:
    """Return Wilder's relative strength index, with NaN where it is undefined."""
    rsi = np.full(len(closes), np.nan)
    if len(closes) > RSI_PERIOD:
        changes = np.diff(closes)
        avg_gain, avg_loss = (
            _compute_ema(
                np.append(moves[:RSI_PERIOD].mean(), moves[RSI_PERIOD:]), 1 / RSI_PERIOD
            )
            for moves in (np.maximum(changes, 0), np.maximum(-changes, 0))
        )
        np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=rsi[RSI_PERIOD:],
            where=avg_gain + avg_loss > 0,
        )
    return rsi


def _compute_ema_and_rsi(closes: np.ndarray) -> list[np.ndarray]:
    return [
        *(_compute_ema(closes, 2 / (n + 1)) for n in EMA_PERIODS),
        _compute_rsi(closes),
    ]


def compute_recursive_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages and the relative strength index over each stock's full history.

    Each value depends on the previous result, which window functions cannot express, so the recurrence runs
    as a vectorised Arrow UDF in a Python worker.
    """
    indicator_columns = dict.fromkeys(
        [*(f"ema_{n}" for n in EMA_PERIODS), f"rsi_{RSI_PERIOD}"], "double"
    )

    def compute_batch_indicators(batch):
        batch = batch.sort_by([(name, "ascending") for name in BAR_KEY])
        stock_offsets = np.flatnonzero(np.diff(batch["stock_id"].to_numpy())) + 1
        indicators = np.hstack(
            [
                _compute_ema_and_rsi(closes)
                for closes in np.split(batch["close"].to_numpy(), stock_offsets)
            ]
        )
        arrays = {
            name: pa.array(values, from_pandas=True)
            for name, values in zip(indicator_columns, indicators)
        }
        return pa.table({**{name: batch[name] for name in BAR_KEY}, **arrays})

    return (
        filter_valid_closes(bars)
        .selectExpr(
            *BAR_KEY,
            "double(close_price) AS close",
            f"stock_id div {_STOCKS_PER_CALL} AS call",
        )
        .groupBy("call")
        .applyInArrow(
            compute_batch_indicators,
            to_ddl({"stock_id": "bigint", "trade_date": "date", **indicator_columns}),
        )
    )
