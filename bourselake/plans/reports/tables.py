"""Define and load the four tables extracted from the daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.numbers import MONEY_TYPE
from bourselake.functions.sql import exprs, comma_join
from bourselake.operators.columns import union_by_name
from bourselake.plans.landing.feed import (
    FEED_ERRORS,
    Feed,
    Landing,
    define_daily_table,
    build_date_errors,
    build_file_errors,
    with_table_names,
)
from bourselake.plans.reports import sections
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Load, Snapshot, Table

_REPORT_COLUMNS = {"exchange_id": "bigint", "report_date": "date"}
_POSITION_COLUMNS = {
    "file_id": "bigint",
    **dict.fromkeys(sections.POSITION_COLUMNS, "int"),
}

SECTION_COLUMNS = {
    "file_id": "bigint",
    "section_no": "int",
    **_REPORT_COLUMNS,
    "page_nos": "array<int>",
    "first_page": "int",
    "last_page": "int",
}
MACRO_COLUMNS = {
    "file_id": "bigint",
    "board": "string",
    **_REPORT_COLUMNS,
    **{name: data_type for name, (_, data_type) in sections.MACRO_METRICS.items()},
}
MEETING_COLUMNS = {
    **_POSITION_COLUMNS,
    **_REPORT_COLUMNS,
    "symbol": "string",
    "company": "string",
    "meeting_at": "timestamp_ntz",
    "city": "string",
    "subject": "string",
}
SECTOR_COLUMNS = {
    **_POSITION_COLUMNS,
    "column_no": "int",
    **_REPORT_COLUMNS,
    "sector_name": "string",
    "measure": "string",
    "figure": MONEY_TYPE,
}
SIX_MONTH_COLUMNS = {
    "file_id": "bigint",
    "table_no": "int",
    "row_no": "int",
    **_REPORT_COLUMNS,
    "month_label": "string",
    **dict.fromkeys(sections.MONTHLY_METRICS, MONEY_TYPE),
}

REPORT_SECTIONS = define_daily_table(
    "report_sections", {**SECTION_COLUMNS, "arrived_at": "timestamp_ntz"}
)
MACRO_VIEW = define_daily_table("macro_view", MACRO_COLUMNS)
BOARD_MEETINGS = define_daily_table("board_meetings", MEETING_COLUMNS)
SECTOR_INDEX = define_daily_table("sector_index", SECTOR_COLUMNS)
SIX_MONTH_SUMMARY = define_daily_table("six_month_summary", SIX_MONTH_COLUMNS)

# The target table and extractor function for each section.
SECTION_TABLES = {
    sections.MACRO_SECTION: (MACRO_VIEW, sections.macro_view),
    sections.MEETINGS_SECTION: (BOARD_MEETINGS, sections.board_meetings),
    sections.SECTOR_SECTION: (SECTOR_INDEX, sections.sector_index),
    sections.SIX_MONTH_SECTION: (SIX_MONTH_SUMMARY, sections.six_month_summary),
}


def _find_undecoded_reports(landing: Landing) -> DataFrame:
    undecoded_files = sections.get_report_files(landing).join(
        landing.pages.select("file_id").distinct(), "file_id", "left_anti"
    )
    return build_file_errors(undecoded_files, "undecoded")


def _build_section_tables(
    rows: DataFrame, layout: sections.ReportLayout
) -> dict[Table, DataFrame]:
    rows_by_table = {
        table: extract(rows, layout) for table, extract in SECTION_TABLES.values()
    }
    return (
        rows_by_table
        if layout.date_formats
        else {
            **rows_by_table,
            FEED_ERRORS: build_date_errors(sections.infer_meeting_date_orders(rows)),
        }
    )


def build_report_feed(layout: sections.ReportLayout = sections.ReportLayout()) -> Feed:
    """Build the feed for reports with the given layout."""

    def store(load: Load, landing: Landing) -> None:
        """Scan the page text and join the grid once, then extract the four sections concurrently."""
        load.append_each(
            {
                REPORT_SECTIONS: sections.find_section_pages(landing, layout),
                FEED_ERRORS: _find_undecoded_reports(landing),
            }
        )
        rows = materialize(
            sections.join_section_grid(load.offered(REPORT_SECTIONS), landing.grid)
        )
        load.append_each(_build_section_tables(rows, layout))

    def preview(landing: Landing) -> DataFrame:
        rows = materialize(sections.extract_section_rows(landing, layout))
        return union_by_name(
            *map(
                with_table_names,
                (
                    _build_section_tables(rows, layout),
                    {FEED_ERRORS: _find_undecoded_reports(landing)},
                ),
            )
        )

    return Feed(
        "report",
        tuple(table for table, _ in SECTION_TABLES.values()),
        store,
        preview,
        (REPORT_SECTIONS,),
    )


REPORT_FEED = build_report_feed()


def get_section_status(snapshot: Snapshot, landing: Landing) -> DataFrame:
    """Return the status (`absent`, `empty` or `loaded`) and stored row count for each report and section."""
    section_key = ["file_id", "section_no"]
    row_counts = union_by_name(
        snapshot.read(REPORT_SECTIONS).selectExpr(*section_key, "0 AS row_count"),
        *(
            snapshot.read(table).selectExpr(
                "file_id", f"{section_no} AS section_no", "1 AS row_count"
            )
            for section_no, (table, _) in SECTION_TABLES.items()
        ),
    )
    return (
        sections.get_report_files(landing)
        .selectExpr(
            "*", f"explode(array({comma_join(map(str, SECTION_TABLES))})) AS section_no"
        )
        .join(
            row_counts.groupBy(*section_key).agg(*exprs("sum(row_count) AS row_count")),
            section_key,
            "left",
        )
        .selectExpr(
            *section_key,
            *_REPORT_COLUMNS,
            "CASE WHEN row_count IS NULL THEN 'absent' WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END AS status",
            "coalesce(row_count, 0) AS row_count",
        )
    )
