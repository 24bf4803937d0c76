"""Industry and exchange analytics: returns, beta, peer correlation, market caps and volume quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.dates import month_start
from bourselake.functions.numbers import price_return, safe_divide, total, sum_or_zero
from bourselake.functions.sql import exprs, comma_join, over
from bourselake.functions.statistics import correlation, slope
from bourselake.operators.correlation import SERIES_PER_BLOCK, find_most_correlated
from bourselake.plans.prices.bars import BAR_KEY
from bourselake.plans.prices.indicators import filter_valid_closes

MIN_BETA_DAYS = 20
MIN_SHARED_DAYS = 60
PEER_COUNT = 3
VOLUME_QUANTILES = {"volume_p50": 0.5, "volume_p90": 0.9, "volume_p99": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_stock_exchanges(stocks: DataFrame, industries: DataFrame) -> DataFrame:
    """Add `exchange_id` from each stock's industry, dropping stocks whose industry is unknown or has no exchange."""
    industry_exchanges = industries.where("exchange_id IS NOT NULL").select(
        "industry_id", "exchange_id"
    )
    return stocks.join(industry_exchanges, "industry_id")


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute `daily_return` for bars whose close and previous close are both positive."""
    return bars.where("close_price > 0 AND ldcp > 0").selectExpr(
        *BAR_KEY, f"{price_return('close_price', 'ldcp')} AS daily_return"
    )


def compute_exchange_returns(
    bars: DataFrame, stocks: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute daily returns for stocks that belong to an exchange, including their `exchange_id`."""
    return compute_daily_returns(bars).join(
        get_stock_exchanges(stocks, industries).select("stock_id", "exchange_id"),
        "stock_id",
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute `market_return` per exchange and date as the equal-weighted mean of its stocks' returns."""
    return returns.groupBy("exchange_id", "trade_date").agg(
        *exprs("avg(daily_return) AS market_return")
    )


def compute_yearly_beta(returns: DataFrame) -> DataFrame:
    """Regress each stock's returns on market returns for each calendar year with at least `MIN_BETA_DAYS` returns."""
    return (
        returns.join(compute_market_returns(returns), ["exchange_id", "trade_date"])
        .groupBy(*exprs("stock_id", "year(trade_date) AS year", "exchange_id"))
        .agg(
            *exprs(
                "count(*) AS day_count",
                f"{slope('daily_return', 'market_return')} AS beta",
                f"pow({correlation('daily_return', 'market_return')}, 2) AS r_squared",
            )
        )
        .where(f"day_count >= {MIN_BETA_DAYS}")
    )


def find_closest_peers(
    bars: DataFrame, stocks: DataFrame, stocks_per_block: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Find each stock's top peers in the same industry, ranked by correlation of daily returns."""
    return_series = compute_daily_returns(bars).toDF("id", "day", "value")
    industry_members = stocks.where("industry_id IS NOT NULL").selectExpr(
        "stock_id AS id", "industry_id AS group_id"
    )
    return find_most_correlated(
        return_series, industry_members, PEER_COUNT, MIN_SHARED_DAYS, stocks_per_block
    ).selectExpr(
        "id AS stock_id",
        "peer_rank",
        "peer_id AS peer_stock_id",
        "group_id AS industry_id",
        "shared AS shared_days",
        "correlation",
    )


def compute_industry_market_caps(
    bars: DataFrame, stocks: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute each industry's month-end total and free-float market cap, and its weight within its exchange.

    A stock is included from its first month with a close to its last, with the close forward-filled across gaps.
    """
    next_month = f"lead(month) {over(['stock_id'], 'month')}"
    monthly_closes = (
        filter_valid_closes(bars)
        .groupBy(*exprs("stock_id", f"{month_start('trade_date')} AS month"))
        .agg(*exprs("max_by(close_price, trade_date) AS close_price"))
        .selectExpr("*", f"coalesce(add_months({next_month}, -1), month) AS held_until")
        .selectExpr(
            "stock_id",
            "close_price",
            "explode(sequence(month, held_until, INTERVAL 1 MONTH)) AS month_start",
        )
    )
    listed_shares = get_stock_exchanges(
        stocks.where("facts.shares > 0"), industries
    ).selectExpr(
        "stock_id",
        "industry_id",
        "exchange_id",
        "facts.shares",
        "facts.free_float_shares",
    )
    exchange_cap = "sum(market_cap) OVER (PARTITION BY exchange_id, month_start)"
    return (
        monthly_closes.join(listed_shares, "stock_id")
        .groupBy("industry_id", "month_start", "exchange_id")
        .agg(
            *exprs(
                "count(*) AS stock_count",
                f"{total('close_price * shares')} AS market_cap",
                f"{sum_or_zero('close_price * free_float_shares')} AS free_float_cap",
            )
        )
        .selectExpr(
            "*", f"{safe_divide('market_cap', exchange_cap)} AS exchange_weight"
        )
    )


def estimate_volume_quantiles(
    bars: DataFrame, stocks: DataFrame, industries: DataFrame
) -> DataFrame:
    """Estimate quantiles of daily volume per exchange and month; stocks without an exchange form a null group."""
    probabilities = comma_join(map(str, VOLUME_QUANTILES.values()))
    quantiles_expr = (
        f"percentile_approx(volume, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return (
        bars.where("volume > 0")
        .join(
            get_stock_exchanges(stocks, industries).select("stock_id", "exchange_id"),
            "stock_id",
            "left",
        )
        .groupBy(*exprs("exchange_id", f"{month_start('trade_date')} AS month_start"))
        .agg(*exprs("count(*) AS bar_count", f"{quantiles_expr} AS found"))
        .selectExpr(
            "exchange_id",
            "month_start",
            "bar_count",
            *(
                f"found[{index}] AS {name}"
                for index, name in enumerate(VOLUME_QUANTILES)
            ),
        )
    )
