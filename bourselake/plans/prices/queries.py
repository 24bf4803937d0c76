"""Named queries on price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.operators.columns import AuditInfo
from bourselake.plans import defaults
from bourselake.plans.landing.catalog import read_catalog
from bourselake.plans.prices import indicators, market, models, quality
from bourselake.plans.prices.bars import build_daily_bars, find_rejected_lines
from bourselake.session import run_concurrently
from bourselake.sources.tables import read_table, read_tables
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Warehouse


def _read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_bars(*read_tables(spark, data_dir, "price_rows", "stocks"))


def price_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw price lines that a load would quarantine, with the rejection reason."""
    return find_rejected_lines(*read_tables(spark, data_dir, "price_rows", "stocks"))


def unknown_price_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price symbols missing from the stock master, so that their dropped bars can be recovered."""
    return quality.find_unknown_symbols(
        *read_tables(spark, data_dir, "price_rows", "stocks")
    )


def price_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price file's date range and count lines with bad dates, missing values or out-of-range closes."""
    return quality.check_file_quality(read_table(spark, data_dir, "price_rows"))


def price_bar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which overlapping downloads contain conflicting bars for a stock."""
    return quality.find_bar_conflicts(
        *read_tables(spark, data_dir, "price_rows", "stocks")
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of trading days that are missing from each stock's history and need backfilling."""
    return quality.find_history_gaps(
        *read_tables(spark, data_dir, "price_rows", "stocks")
    )


def approx_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts in the raw lines per month, per year and overall."""
    return quality.estimate_coverage(read_table(spark, data_dir, "price_rows"))


def price_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll daily bars up into monthly bars with the month's return."""
    return indicators.aggregate_monthly_bars(_read_daily_bars(spark, data_dir))


def price_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, moving averages, volatility and 52-week range for every bar."""
    return indicators.compute_rolling_indicators(_read_daily_bars(spark, data_dir))


def price_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and recovery date."""
    return indicators.compute_max_drawdown(_read_daily_bars(spark, data_dir))


def price_ema_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index (RSI) over each stock's full history."""
    return indicators.compute_recursive_indicators(_read_daily_bars(spark, data_dir))


def industry_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's month-end market cap and its weight within its exchange."""
    return market.compute_industry_market_caps(
        _read_daily_bars(spark, data_dir),
        *read_tables(spark, data_dir, "stocks", "industries"),
    )


def stock_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's yearly beta against its exchange's market return."""
    stocks, industries = read_tables(spark, data_dir, "stocks", "industries")
    return market.compute_yearly_beta(
        market.compute_exchange_returns(
            _read_daily_bars(spark, data_dir), stocks, industries
        )
    )


def industry_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's three most correlated industry peers."""
    return market.find_closest_peers(
        _read_daily_bars(spark, data_dir), read_table(spark, data_dir, "stocks")
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily volume per exchange and month, as liquidity thresholds."""
    return market.estimate_volume_quantiles(
        _read_daily_bars(spark, data_dir),
        *read_tables(spark, data_dir, "stocks", "industries"),
    )


def stock_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into four styles by volatility, liquidity and price level."""
    return models.cluster_stocks_by_style(_read_daily_bars(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, test_start: date = defaults.VOLUME_TEST_START
) -> DataFrame:
    """Train a next-day volume model on earlier bars and return its forecasts from `test_start` onwards."""
    return models.forecast_volume(_read_daily_bars(spark, data_dir), test_start).rows
