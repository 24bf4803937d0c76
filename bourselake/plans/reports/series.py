"""Persistent tables that deduplicate data repeated across daily reports: the meeting calendar and monthly series.

Each stored row carries lineage columns, so merges are idempotent and order-independent,
and a late-arriving older report never overwrites newer data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.dates import parse_date
from bourselake.functions.numbers import MONEY_TYPE
from bourselake.functions.sql import exprs, comma_join
from bourselake.operators.joins import look_up
from bourselake.plans.prices.bars import build_stock_id_lookup
from bourselake.plans.reports.sections import MONTHLY_METRICS
from bourselake.storage.warehouse import Load, Table

MEETING_KEY = ("exchange_id", "symbol", "meeting_at")
MONTH_KEY = ("exchange_id", "month_start")

# Tie-breakers for rows with the same report date: the row with the highest values is the latest.
_LINEAGE_COLUMNS = {
    "arrived_at": "timestamp_ntz",
    "file_id": "bigint",
    "page_no": "int",
    "table_no": "int",
    "row_no": "int",
}
_MIN_MAX_COLUMNS = {
    f"{agg_func}_{metric}": (agg_func, metric)
    for metric in MONTHLY_METRICS
    for agg_func in ("min", "max")
}

CALENDAR_COLUMNS = {
    "exchange_id": "bigint",
    "symbol": "string",
    "meeting_at": "timestamp_ntz",
    "stock_id": "bigint",
    "city": "string",
    "subject": "string",
    "first_announced": "date",
    "last_announced": "date",
}
MONTHLY_COLUMNS = {
    "exchange_id": "bigint",
    "month_start": "date",
    "report_date": "date",
    **dict.fromkeys(MONTHLY_METRICS, MONEY_TYPE),
    "restated": "boolean",
}
MEETING_CALENDAR = Table(
    "meeting_calendar", {**CALENDAR_COLUMNS, **_LINEAGE_COLUMNS}, key=MEETING_KEY
)
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    {
        **MONTHLY_COLUMNS,
        **_LINEAGE_COLUMNS,
        **dict.fromkeys(_MIN_MAX_COLUMNS, MONEY_TYPE),
    },
    key=MONTH_KEY,
)


def _prepare_announcements(meetings: DataFrame, stocks: DataFrame) -> DataFrame:
    return (
        meetings.where(
            "meeting_at IS NOT NULL AND report_date IS NOT NULL AND symbol != ''"
        )
        .selectExpr(
            "*", "report_date AS first_announced", "report_date AS last_announced"
        )
        .transform(
            look_up,
            build_stock_id_lookup(stocks),
            ["symbol"],
            "left",
            spread_by="file_id",
        )
    )


def _merge_meetings(rows: DataFrame) -> DataFrame:
    latest_expr = f"max(struct(last_announced, {comma_join(_LINEAGE_COLUMNS)}, city, subject)) AS latest"
    return (
        rows.groupBy(*MEETING_KEY)
        .agg(
            *exprs(
                "max(stock_id) AS stock_id",
                "min(first_announced) AS first_announced",
                latest_expr,
            )
        )
        .selectExpr(*MEETING_KEY, "stock_id", "first_announced", "latest.*")
    )


def build_meeting_calendar(meetings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the calendar that upserting these announcements would produce, without writing it."""
    return _merge_meetings(_prepare_announcements(meetings, stocks))


def upsert_meetings(load: Load, meetings: DataFrame, stocks: DataFrame) -> None:
    """Upsert announcements into the calendar; a rescheduled meeting is treated as a separate meeting."""
    load.merge(
        MEETING_CALENDAR, _prepare_announcements(meetings, stocks), _merge_meetings
    )


def _merge_monthly_summaries(rows: DataFrame) -> DataFrame:
    latest_expr = f"max(struct(report_date, {comma_join((*_LINEAGE_COLUMNS, *MONTHLY_METRICS))})) AS latest"
    is_restated = " OR ".join(
        f"min_{metric} IS DISTINCT FROM max_{metric}" for metric in MONTHLY_METRICS
    )
    return (
        rows.groupBy(*MONTH_KEY)
        .agg(
            *exprs(
                latest_expr,
                *(
                    f"{agg_func}({column}) AS {column}"
                    for column, (agg_func, _) in _MIN_MAX_COLUMNS.items()
                ),
            )
        )
        .selectExpr(
            *MONTH_KEY, "latest.*", *_MIN_MAX_COLUMNS, f"{is_restated} AS restated"
        )
    )


def upsert_monthly_summaries(load: Load, summaries: DataFrame) -> None:
    """Upsert six-month summaries into one series per exchange, keeping the latest reported values for each month.

    Each metric's minimum and maximum are also tracked; a month is `restated` if they differ.
    """
    monthly_rows = summaries.selectExpr(
        "*",
        f"{parse_date('month_label', 'MMM yyyy')} AS month_start",
        *(f"{metric} AS {column}" for column, (_, metric) in _MIN_MAX_COLUMNS.items()),
    )
    load.merge(
        MONTHLY_SUMMARY,
        monthly_rows.where("report_date IS NOT NULL AND month_start IS NOT NULL"),
        _merge_monthly_summaries,
    )
