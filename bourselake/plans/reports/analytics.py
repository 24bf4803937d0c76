"""Analytics that combine the daily report tables with master data, quotes and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.numbers import price_return, sum_volume_as_bigint
from bourselake.functions.sql import exprs, comma_join, over
from bourselake.functions.text import single_spaced, trimmed, without_commas
from bourselake.operators.columns import union_by_name
from bourselake.operators.keys import get_latest_ids
from bourselake.operators.ranking import first_per_group
from bourselake.plans.reports.sections import POSITION_COLUMNS

# Aggregations that recompute macro view metrics from the quotes. Breadth counts require two valid prices,
# whereas traded volume includes every quote.
_HAS_PRICES = "close_price > 0 AND ldcp > 0"
_RECONCILIATION_AGGS = {
    "advancers": f"count_if({_HAS_PRICES} AND close_price > ldcp)",
    "decliners": f"count_if({_HAS_PRICES} AND close_price < ldcp)",
    "neutral": f"count_if({_HAS_PRICES} AND close_price = ldcp)",
    "traded_volume": sum_volume_as_bigint("greatest(volume, 0)"),
}


def _normalize_name(column: str) -> str:
    """Remove commas and collapse whitespace for matching, since reports omit commas and wrap names across lines."""
    return trimmed(single_spaced(without_commas(column)))


def get_latest_industry_metrics(
    sector_index: DataFrame, industries: DataFrame
) -> DataFrame:
    """Return the latest reported value per exchange, report date, sector and measure, with the sector's industry.

    `industry_id` is null if no industry on that exchange matches the sector name.
    """
    metric_key = ("exchange_id", "report_date", "sector_name", "measure")
    latest_first = comma_join(
        f"{name} DESC"
        for name in ("arrived_at", "file_id", *POSITION_COLUMNS, "column_no")
    )
    metrics = sector_index.where("report_date IS NOT NULL").withColumn(
        "sector_name", F.expr(_normalize_name("sector_name"))
    )
    industry_ids = get_latest_ids(
        industries,
        ["exchange_id", f"{_normalize_name('industry_name')} AS sector_name"],
        "industry_id",
    )
    return (
        first_per_group(metrics, metric_key, latest_first)
        .join(industry_ids, ["exchange_id", "sector_name"], "left")
        .selectExpr(*metric_key, "industry_id", "figure")
    )


def reconcile_macro_view(macro_view: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile each report's breadth and volume, summed across both boards, with the same day's quotes.

    Each `<metric>_diff` is the reported value minus the value computed from quotes, or null if either is missing.
    """
    reported_totals = macro_view.groupBy("file_id", "exchange_id", "report_date").agg(
        *exprs(
            *(
                f"IF(count({name}) = count(*), {sum_volume_as_bigint(name)}, NULL) AS {name}"
                for name in _RECONCILIATION_AGGS
            )
        )
    )
    quote_totals = (
        quotes.where("market = 'ready'")
        .groupBy(*exprs("exchange_id", "trade_date AS report_date"))
        .agg(
            *exprs(
                *(
                    f"{agg_expr} AS counted_{name}"
                    for name, agg_expr in _RECONCILIATION_AGGS.items()
                )
            )
        )
    )
    return reported_totals.join(
        quote_totals, ["exchange_id", "report_date"], "left"
    ).selectExpr(
        *reported_totals.columns,
        *(
            f"try_subtract({name}, counted_{name}) AS {name}_diff"
            for name in _RECONCILIATION_AGGS
        ),
    )


def compute_price_reaction(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare a stock's last close before each meeting day with its first and fifth close after it.

    Meeting days are merged into the stock's price timeline, which has at most one row per date.
    """
    meeting_days = (
        calendar.where("stock_id IS NOT NULL")
        .selectExpr("stock_id", "date(meeting_at) AS day")
        .distinct()
    )
    timeline = union_by_name(
        meeting_days.selectExpr("*", "true AS meets"),
        bars.where("close_price > 0").selectExpr(
            "stock_id", "trade_date AS day", "close_price"
        ),
    )
    non_null_window = f"IGNORE NULLS {over(['stock_id'], 'day')}"
    return (
        timeline.repartition("stock_id")
        .groupBy("stock_id", "day")
        .agg(*exprs("any(meets) AS meets", "max(close_price) AS close_price"))
        .selectExpr(
            "stock_id",
            "meets",
            "day AS meeting_date",
            f"lag(close_price) {non_null_window} AS close_before",
            f"lead(close_price) {non_null_window} AS close_after",
            f"lead(close_price, 5) {non_null_window} AS close_after_5",
        )
        .where("meets")
        .selectExpr(
            "* EXCEPT (meets)",
            f"{price_return('close_after', 'close_before')} AS reaction",
            f"{price_return('close_after_5', 'close_before')} AS reaction_5",
        )
    )
