"""Off-market broker analytics: net positions, round trips and the counterparty graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.dates import month_start
from bourselake.functions.numbers import PRICE_TYPE, TOTAL, sum_or_zero
from bourselake.functions.sql import exprs, over
from bourselake.functions.text import matches, trimmed
from bourselake.operators.graphs import connected_components, page_rank
from bourselake.operators.joins import broadcast_if_small
from bourselake.operators.sequences import LINES_PER_BLOCK, with_next_values
from bourselake.storage.scratch import materialize

ROUND_TRIP_DAYS = 7
DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 20


def _is_member_code(column: str) -> str:
    """Return a predicate matching three-digit member codes, which limits each broker graph to 1,000 nodes."""
    return matches(column, r"\d{3}")


def member_names(brokers: DataFrame) -> DataFrame:
    """Build a broker lookup deduplicated by trimmed member code, keeping the name that sorts first."""
    grouped = brokers.groupBy(*exprs(f"{trimmed('member_code')} AS member_code"))
    return broadcast_if_small(grouped.agg(*exprs("min(member_name) AS member_name")))


def filter_inter_member_trades(trades: DataFrame) -> DataFrame:
    """Keep the broker trades between two different, well-formed member codes."""
    return trades.where(
        f"trade_kind = 'broker' AND {_is_member_code('buyer')} AND {_is_member_code('seller')} AND buyer != seller"
    )


def compute_net_positions(trades: DataFrame, brokers: DataFrame) -> DataFrame:
    """Compute each broker's monthly bought, sold, crossed and net value, and rank brokers by gross traded value."""
    sides = ("bought", "sold", "crossed")
    positions = (
        trades.selectExpr(
            "exchange_id",
            f"{month_start('trade_date')} AS month_start",
            "trade_value",
            """explode(IF(trade_kind = 'broker', map('bought', buyer, 'sold', seller), map('crossed', member_code)))
               AS (side, code)""",
        )
        .groupBy(
            *exprs("exchange_id", "month_start", f"{trimmed('code')} AS member_code")
        )
        .agg(
            *exprs(
                "count(*) AS side_count",
                *(
                    f"""{sum_or_zero(f"IF(side = '{side}', trade_value, NULL)")} AS {side}_value"""
                    for side in sides
                ),
            )
        )
        .where(_is_member_code("member_code"))
    )
    rank_window = over(
        ["exchange_id", "month_start"], "bought_value + sold_value + crossed_value DESC"
    )
    return positions.join(member_names(brokers), "member_code", "left").selectExpr(
        "exchange_id",
        "month_start",
        "member_code",
        "member_name",
        "side_count",
        *(f"{side}_value" for side in sides),
        f"CAST(bought_value - sold_value AS {TOTAL}) AS net_value",
        f"rank() {rank_window} AS business_rank",
    )


def compute_pair_totals(trades: DataFrame, brokers: DataFrame) -> DataFrame:
    """Aggregate monthly trades per seller and buyer pair; names are null for codes missing from `brokers`."""
    pairs = (
        filter_inter_member_trades(trades)
        .groupBy(
            *exprs(
                "exchange_id",
                f"{month_start('trade_date')} AS month_start",
                "seller",
                "buyer",
            )
        )
        .agg(
            *exprs(
                "count(*) AS trade_count",
                f"{sum_or_zero('trade_value')} AS trade_value",
            )
        )
    )
    member_lookup = member_names(brokers)
    for side in ("seller", "buyer"):
        pairs = pairs.join(member_lookup.toDF(side, f"{side}_name"), side, "left")
    return pairs.selectExpr(
        "exchange_id",
        "month_start",
        "seller",
        "seller_name",
        "buyer",
        "buyer_name",
        "trade_count",
        "trade_value",
    )


def find_round_trips(trades: DataFrame) -> DataFrame:
    """Match each broker trade to the next trade that reverses it within `ROUND_TRIP_DAYS` days.

    Trades are ordered within each exchange, symbol, quantity and broker pair, and each looks up the next trade in
    the opposite direction. This avoids a quadratic self-join, even for very active pairs.
    """
    trade_columns = (
        "file_id",
        "line_no",
        "exchange_id",
        "trade_date",
        "symbol",
        "buyer",
        "seller",
        "turnover",
    )
    details_expr = "struct(trade_date, file_id, line_no, rate)"
    candidates = (
        filter_inter_member_trades(trades)
        .where("symbol IS NOT NULL AND turnover > 0")
        .selectExpr(*trade_columns, "rate")
    )
    trades_with_next = with_next_values(
        materialize(candidates).selectExpr(
            "*", "concat(least(buyer, seller), greatest(buyer, seller)) AS pair"
        ),
        keys=["exchange_id", "symbol", "turnover", "pair"],
        block=f"struct(trade_date, file_id, line_no div {LINES_PER_BLOCK})",
        order="line_no",
        next_to_lower=f"IF(buyer < seller, {details_expr}, NULL)",
        next_to_higher=f"IF(buyer > seller, {details_expr}, NULL)",
    )
    return (
        trades_with_next.selectExpr(
            "*", "IF(buyer < seller, next_to_higher, next_to_lower) AS reversal"
        )
        .selectExpr(
            *trade_columns,
            "reversal.file_id AS reverse_file_id",
            "reversal.line_no AS reverse_line_no",
            "datediff(reversal.trade_date, trade_date) AS days_apart",
            f"try_cast(reversal.rate - rate AS {PRICE_TYPE}) AS rate_change",
        )
        .where(f"days_apart <= {ROUND_TRIP_DAYS}")
    )


def _build_bidirectional_edges(trades: DataFrame) -> DataFrame:
    """Emit a (`node`, `neighbour`, `paid`) edge in each direction per trade, with `paid` negated for the seller."""
    return filter_inter_member_trades(trades).selectExpr(
        "*",
        "stack(2, buyer, seller, trade_value, seller, buyer, -trade_value) AS (node, neighbour, paid)",
    )


def compute_pagerank(trades: DataFrame) -> DataFrame:
    """Compute broker PageRank per exchange, using seller-to-buyer edges weighted by trade value."""
    nodes = (
        _build_bidirectional_edges(trades.where("trade_value > 0"))
        .groupBy("exchange_id", "node", "neighbour")
        .agg(*exprs("double(sum(greatest(-paid, 0))) AS sold"))
        .groupBy("exchange_id", "node")
        .agg(
            *exprs(
                "collect_list(struct(neighbour, sold)) AS edges",
                "count(*) AS counterparties",
            )
        )
        .selectExpr(
            "exchange_id",
            "node",
            "counterparties",
            "edges.neighbour AS neighbours",
            "edges.sold AS weights",
        )
    )
    scores = page_rank(nodes, ["exchange_id"], DAMPING_FACTOR, PAGERANK_ITERATIONS)
    return scores.selectExpr(
        "exchange_id", "node AS member_code", "score", "counterparties"
    )


def find_netting_groups(trades: DataFrame) -> DataFrame:
    """Find connected components of brokers per exchange and settlement date, with each broker's net payable."""
    group_keys = ("exchange_id", "settlement_date")
    nodes = (
        _build_bidirectional_edges(trades.where("settlement_date IS NOT NULL"))
        .groupBy(*group_keys, "node")
        .agg(
            *exprs(
                "collect_set(neighbour) AS neighbours",
                f"{sum_or_zero('paid')} AS net_payable",
            )
        )
    )
    return connected_components(nodes, group_keys).selectExpr(
        *group_keys,
        "node AS member_code",
        "component AS group_code",
        "component_size AS group_size",
        "net_payable",
    )
