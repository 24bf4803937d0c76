"""Reports on cleaned investor flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.bitsets import bitmap_agg
from bourselake.functions.numbers import (
    TOTAL,
    safe_divide,
    total,
    sum_or_zero,
    sum_volume_as_decimal,
    sum_volume_as_bigint,
)
from bourselake.functions.sql import CUMULATIVE_FRAME, exprs, over
from bourselake.functions.statistics import correlation
from bourselake.functions.text import trimmed
from bourselake.plans.flows.star import IS_UNMAPPED, resolve_labels

SERIES_KEY = ("exchange_id", "kind", "client_type")
STAR_LABEL_COLUMNS = ("client_type", "market_type_name", "sec_code")
PERIOD_KEY = ("kind", "year", "month")

_CLIENT_TYPE_EXPR = f"{trimmed('client_type')} AS client_type"


def compute_monthly_net(flows: DataFrame) -> DataFrame:
    """Aggregate buys and sells by client type, sector and month, using the net figures reported in the source."""
    return flows.groupBy(
        *exprs("exchange_id", *PERIOD_KEY, _CLIENT_TYPE_EXPR, "sec_code")
    ).agg(
        *exprs(
            f"{total('buy_value')} AS buy_value",
            f"{total('sell_value')} AS sell_value",
            f"{sum_volume_as_bigint('net_volume')} AS net_volume",
            f"{total('net_value')} AS net_value",
            f"{total('usd')} AS usd",
            "count(*) AS row_count",
            # Count distinct dates with a day-of-month bitmap to avoid a second shuffle.
            f"bigint(bit_count({bitmap_agg('day(flow_date)')})) AS day_count",
        )
    )


def aggregate_monthly_cells(facts: DataFrame) -> DataFrame:
    """Aggregate cleaned flows or labelled facts by month and all three labels, the finest grain of `compute_star_totals`."""
    return facts.groupBy(*PERIOD_KEY, *STAR_LABEL_COLUMNS).agg(
        *exprs(
            "count(*) AS row_count",
            f"{sum_volume_as_decimal('net_volume')} AS net_volume",
            "sum(usd) AS usd",
        )
    )


def filter_loadable_cells(cells: DataFrame, lookups: DataFrame) -> DataFrame:
    """Drop the cube cells that the star schema load would quarantine, and trim labels to match the stored ones."""
    return (
        resolve_labels(cells, lookups)
        .where(f"NOT {IS_UNMAPPED}")
        .selectExpr(
            *PERIOD_KEY,
            *(f"{trimmed(label)} AS {label}" for label in STAR_LABEL_COLUMNS),
            "row_count",
            "net_volume",
            "usd",
        )
    )


def compute_star_totals(cells: DataFrame) -> DataFrame:
    """Compute monthly totals over a cube of the three labels; a null label marks a total across all its values."""
    return cells.sparkSession.sql(
        f"""SELECT kind, year, month, client_type, market_type_name, sec_code,
                   sum(row_count) AS row_count, {sum_volume_as_bigint('net_volume')} AS net_volume, {total('usd')} AS usd
            FROM {{cells}}
            GROUP BY kind, year, month, CUBE (client_type, market_type_name, sec_code)""",
        cells=cells,
    )


def compute_daily_net_usd(flows: DataFrame) -> DataFrame:
    """Sum each client type's net USD flow by day, returning one row per series and date."""
    return flows.groupBy(
        *exprs("exchange_id", "kind", _CLIENT_TYPE_EXPR, "flow_date")
    ).agg(*exprs(f"{sum_or_zero('usd')} AS net_usd"))


def compute_running_position(flows: DataFrame) -> DataFrame:
    """Compute each client type's month-to-date, year-to-date, trailing 30-day and cumulative net USD flow."""
    order_by = "unix_date(flow_date)"
    windows = {
        "cumulative_usd": over(SERIES_KEY, order_by, CUMULATIVE_FRAME),
        "trailing_30d_usd": over(SERIES_KEY, order_by, "RANGE 29 PRECEDING"),
        "year_to_date_usd": over(
            [*SERIES_KEY, "year(flow_date)"], order_by, CUMULATIVE_FRAME
        ),
        "month_to_date_usd": over(
            [*SERIES_KEY, "trunc(flow_date, 'month')"], order_by, CUMULATIVE_FRAME
        ),
    }
    return (
        compute_daily_net_usd(flows)
        .selectExpr(
            "*",
            *(f"sum(net_usd) {window} AS {name}" for name, window in windows.items()),
        )
        .selectExpr(
            *SERIES_KEY,
            "flow_date",
            "net_usd",
            "month_to_date_usd",
            "year_to_date_usd",
            "trailing_30d_usd",
            "cumulative_usd",
        )
    )


def compare_foreign_and_local(flows: DataFrame) -> DataFrame:
    """Pivot net and gross value into foreign and local columns by day and sector, with the foreign share of gross."""
    kind_by_origin = {"foreign": "fipi", "local": "lipi"}
    amounts = flows.selectExpr(
        "exchange_id",
        "flow_date",
        "sec_code",
        "kind",
        "coalesce(net_value, 0) AS net",
        "abs(coalesce(buy_value, 0)) + abs(coalesce(sell_value, 0)) AS gross",
    )
    sum_exprs = (
        f"CAST(sum({measure}) FILTER (WHERE kind = '{kind}') AS {TOTAL}) AS {origin}_{measure}"
        for measure in ("net", "gross")
        for origin, kind in kind_by_origin.items()
    )
    return (
        amounts.groupBy("exchange_id", "flow_date", "sec_code")
        .agg(*exprs(*sum_exprs))
        .selectExpr(
            "*",
            f"{safe_divide('foreign_gross', 'foreign_gross + local_gross')} AS foreign_share",
        )
    )


def aggregate_futures_by_contract(flows: DataFrame) -> DataFrame:
    """Aggregate futures flows by contract month; a contract month before the flow's month falls in the next year."""
    return (
        flows.where("contract_month > 0")
        .selectExpr(
            "*",
            "make_date(year + int(contract_month < month), contract_month, 1) AS contract_start",
        )
        .groupBy(*exprs("exchange_id", "kind", _CLIENT_TYPE_EXPR, "contract_start"))
        .agg(
            *exprs(
                f"{sum_volume_as_bigint('coalesce(buy_volume, 0)')} AS buy_volume",
                f"{sum_volume_as_bigint('coalesce(sell_volume, 0)')} AS sell_volume",
                f"{sum_or_zero('net_value')} AS net_value",
                f"{sum_or_zero('IF(flow_date < contract_start, net_value, NULL)')} AS early_net_value",
                "min(flow_date) AS first_date",
                "max(flow_date) AS last_date",
            )
        )
    )


def compute_return_correlation(
    flows: DataFrame, market_returns: DataFrame
) -> DataFrame:
    """Correlate each client type's daily net USD flow with `market_returns(exchange_id, trade_date, market_return)`."""
    return (
        compute_daily_net_usd(flows)
        .join(
            market_returns.withColumnRenamed("trade_date", "flow_date"),
            ["exchange_id", "flow_date"],
            "left",
        )
        .selectExpr(
            *SERIES_KEY,
            "market_return",
            "IF(market_return IS NULL, NULL, double(net_usd)) AS flow",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *exprs(
                "count(flow) AS day_count",
                f"IF(count(flow) >= 3, {correlation('flow', 'market_return')}, NULL) AS correlation",
            )
        )
    )
