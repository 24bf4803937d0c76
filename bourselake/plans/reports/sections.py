"""Locate the four target sections in decoded reports and extract a table from each."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.cells import (
    any_cell_contains,
    cell_under,
    column_index,
    transform_cells,
)
from bourselake.functions.dates import (
    COMMON_TIMES,
    ISO_DATE,
    NAMED_MONTH_DATE,
    PADDED_TIMES,
    combine_date_time,
    parse_date,
)
from bourselake.functions.numbers import MONEY_TYPE, parse_number
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.functions.text import (
    on_one_line,
    single_spaced,
    trimmed,
    without_commas,
)
from bourselake.operators import grid as pages
from bourselake.operators.columns import with_parsed
from bourselake.operators.date_orders import infer_field_orders, with_parsed_date
from bourselake.plans.landing.feed import FILE_COLUMNS, Landing
from bourselake.storage.scratch import materialize

MACRO_SECTION = 1
MEETINGS_SECTION = 5
SECTOR_SECTION = 12
SIX_MONTH_SECTION = 13
SINGLE_PAGE_SECTIONS = (MACRO_SECTION, SIX_MONTH_SECTION)

# Section titles as printed in the report, and the end markers for two of the sections.
SECTION_TITLES = {
    MACRO_SECTION: "SECTION 1: MACRO VIEW OF THE MARKET",
    MEETINGS_SECTION: "SECTION 5: BOARD MEETINGS",
    SECTOR_SECTION: "SECTION 12: ALL SHARES INDEX REPORT (SECTOR WISE)",
    SIX_MONTH_SECTION: "SECTION 13: MAIN BOARD DATA FOR THE LAST 6 MONTHS",
}
MACRO_END_MARKER = "PUBLICLY ISSUED DEBT SECURITIES"
SIX_MONTH_END_MARKER = "SECTION 14: DEFAULTER SEGMENT"

# Macro view: each board's index in a four-cell row, and each metric's printed label and data type.
BOARD_CELL_INDEXES = {"Main Board": 1, "GEM Board": 3}
MACRO_METRICS = {
    "listed_companies": ("Listed Companies", "bigint"),
    "paid_up_capital": ("Paid-up Capital", MONEY_TYPE),
    "market_cap": ("Market Cap", MONEY_TYPE),
    "traded_volume": ("Traded Volume", "bigint"),
    "advancers": ("Advancers", "bigint"),
    "decliners": ("Decliners", "bigint"),
    "neutral": ("Neutral", "bigint"),
    "total": ("Total", "bigint"),
}
# Six-month summary: the metric columns that follow the month label, in order.
MONTHLY_METRICS = (
    "listed_capital",
    "market_cap",
    "ready_turnover",
    "futures_turnover",
    "lead_index",
    "all_share_index",
)

REPORT_COLUMNS = (*FILE_COLUMNS, "report_date", "arrived_at")
POSITION_COLUMNS = ("page_no", "table_no", "row_no")


class ReportLayout(NamedTuple):
    """A report's section markers and its meeting date and time formats.

    If `date_formats` is empty, the date field order is inferred per report from its meeting dates.
    """

    titles: Mapping[int, str] = SECTION_TITLES
    macro_end: str = MACRO_END_MARKER
    six_month_end: str = SIX_MONTH_END_MARKER
    date_formats: tuple[str, ...] = (NAMED_MONTH_DATE,)
    time_formats: tuple[str, ...] = PADDED_TIMES


LENIENT_LAYOUT = ReportLayout(
    date_formats=(NAMED_MONTH_DATE, ISO_DATE), time_formats=COMMON_TIMES
)


def get_report_files(landing: Landing) -> DataFrame:
    """Return the report files, with `report_date` parsed from their PDF metadata (`D:yyyyMMdd...`)."""
    report_date = parse_date("substr(creation_date_raw, 3, 8)", "yyyyMMdd")
    return landing.files.where("feed = 'report'").selectExpr(
        *FILE_COLUMNS, f"{report_date} AS report_date", "arrived_at"
    )


def find_section_pages(
    landing: Landing, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """List the pages that contain each section's title, excluding page 1 (the table of contents)."""
    title_matches = comma_join(
        f"IF(contains(page_text, {literal(title)}), {section_no}, NULL)"
        for section_no, title in layout.titles.items()
    )
    return (
        landing.pages.where("page_no != 1")
        .selectExpr(
            "file_id", "page_no", f"explode(array({title_matches})) AS section_no"
        )
        .where("section_no IS NOT NULL")
        .groupBy("file_id", "section_no")
        .agg(
            *exprs(
                "sort_array(collect_set(page_no)) AS page_nos",
                "min(page_no) AS first_page",
                "max(page_no) AS last_page",
            )
        )
        .join(get_report_files(landing), "file_id")
    )


def join_section_grid(sections: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the grid rows on each section's pages, with `section_no` and the report columns.

    Each extractor below takes these rows and filters them to its own section.
    """
    last_page = f"IF(section_no IN {SINGLE_PAGE_SECTIONS}, first_page, last_page)"
    section_pages = sections.selectExpr(
        *REPORT_COLUMNS,
        "section_no",
        f"explode(sequence(first_page, {last_page})) AS page_no",
    )
    return grid.join(section_pages, ["file_id", "page_no"])


def extract_section_rows(
    landing: Landing, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Locate the sections of the landed reports and return their grid rows (see `join_section_grid`)."""
    return join_section_grid(find_section_pages(landing, layout), landing.grid)


def _extract_metric_rows(rows: DataFrame, layout: ReportLayout) -> DataFrame:
    return (
        rows.where(f"section_no = {MACRO_SECTION} AND is_main")
        .transform(pages.compact_cells)
        .transform(pages.rows_until, any_cell_contains("cells", layout.macro_end))
        .where("size(cells) = 4")
        .transform(pages.clean_cells, without_commas)
    )


def _unpivot_boards(rows: DataFrame) -> DataFrame:
    stack_args = comma_join(
        f"{literal(board)}, {index}" for board, index in BOARD_CELL_INDEXES.items()
    )
    return rows.selectExpr(
        "*", f"stack({len(BOARD_CELL_INDEXES)}, {stack_args}) AS (board, board_cell)"
    )


def macro_view(rows: DataFrame, layout: ReportLayout = ReportLayout()) -> DataFrame:
    """Pivot the macro view from one row per metric to one row per board, with a column for each of `MACRO_METRICS`."""
    first_row_aggs = (
        f"min_by(cells, struct(table_no, row_no)) FILTER (WHERE cells[0] = {literal(label)}) AS {name}"
        for name, (label, _) in MACRO_METRICS.items()
    )
    return _unpivot_boards(
        _extract_metric_rows(rows, layout)
        .groupBy(*REPORT_COLUMNS, "page_no")
        .agg(*exprs(*first_row_aggs))
    ).selectExpr(
        *REPORT_COLUMNS,
        "board",
        *(
            f"{parse_number(f'{name}[board_cell]', data_type)} AS {name}"
            for name, (_, data_type) in MACRO_METRICS.items()
        ),
    )


def extract_macro_metrics(
    rows: DataFrame, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Extract every macro view metric, regardless of label, as one row per source row and board."""
    return _unpivot_boards(_extract_metric_rows(rows, layout)).selectExpr(
        "file_id",
        "table_no",
        "row_no",
        "board",
        "exchange_id",
        "report_date",
        "cells[0] AS metric",
        "cells[board_cell] AS figure_text",
        f"{parse_number('cells[board_cell]', MONEY_TYPE)} AS figure",
    )


def _extract_meeting_cells(rows: DataFrame) -> DataFrame:
    """Return the meeting cells with `date` and `time`; each page has its own `header` and column order."""
    return (
        rows.where(f"section_no = {MEETINGS_SECTION} AND is_main")
        .transform(pages.complete_rows)
        .transform(pages.drop_first_column)
        .transform(pages.promote_header)
        .selectExpr(
            "*", f"{cell_under('Date')} AS date", f"{cell_under('Time')} AS time"
        )
    )


def infer_meeting_date_orders(rows: DataFrame) -> DataFrame:
    """Infer the date field order of each report that announces meetings (see `infer_field_orders`)."""
    return infer_field_orders(_extract_meeting_cells(rows), list(FILE_COLUMNS), "date")


def _parse_meeting_rows(rows: DataFrame, layout: ReportLayout) -> DataFrame:
    cells = _extract_meeting_cells(rows)
    if layout.date_formats:
        parsed_rows = with_parsed(cells, day=parse_date("date", *layout.date_formats))
    else:
        parsed_rows = with_parsed_date(
            cells,
            materialize(infer_meeting_date_orders(rows)),
            ["file_id"],
            "date",
            "day",
        )
    return with_parsed(
        parsed_rows, meeting_at=combine_date_time("day", "time", layout.time_formats)
    )


def board_meetings(rows: DataFrame, layout: ReportLayout = ReportLayout()) -> DataFrame:
    """Extract the announced meetings with their standard columns."""
    detail_exprs = (
        f"{cell_under(title)} AS {title.lower()}"
        for title in ("Symbol", "Company", "City", "Subject")
    )
    return _parse_meeting_rows(rows, layout).selectExpr(
        *REPORT_COLUMNS, *POSITION_COLUMNS, *detail_exprs, "meeting_at"
    )


def extract_meeting_fields(
    rows: DataFrame, layout: ReportLayout = LENIENT_LAYOUT
) -> DataFrame:
    """Unpivot every meeting column except the serial number to one row per cell, regardless of header."""
    return (
        _parse_meeting_rows(rows, layout)
        .selectExpr("*", "posexplode(cells) AS (cell_index, field_value)")
        .selectExpr(
            "file_id",
            *POSITION_COLUMNS,
            "cell_index + 2 AS column_no",
            "exchange_id",
            "report_date",
            "header[cell_index] AS field_name",
            "field_value",
            "meeting_at",
        )
    )


def sector_index(rows: DataFrame, layout: ReportLayout = ReportLayout()) -> DataFrame:
    """Extract the sector indices as one row per sector and measure, taking the measures from each page's header."""
    return (
        rows.where(f"section_no = {SECTOR_SECTION}")
        .transform(pages.compact_cells)
        .transform(
            pages.rows_until,
            any_cell_contains("cells", layout.titles[SIX_MONTH_SECTION]),
        )
        .transform(pages.complete_rows)
        .transform(pages.drop_first_column)
        .transform(pages.promote_header)
        .selectExpr(
            *REPORT_COLUMNS,
            *POSITION_COLUMNS,
            "cells",
            f"{transform_cells('header', on_one_line)} AS header",
        )
        .selectExpr("*", f"{column_index('header', 'Sector Name')} AS name_index")
        .where("name_index >= 0")
        .selectExpr(
            "*",
            f"{on_one_line(trimmed(without_commas('cells[name_index]')))} AS sector_name",
        )
        .selectExpr("*", "posexplode(cells) AS (cell_index, cell)")
        .where("cell_index != name_index")
        .selectExpr(
            *REPORT_COLUMNS,
            *POSITION_COLUMNS,
            "sector_name",
            "cell_index + 2 AS column_no",
            "header[cell_index] AS measure",
            f"{parse_number(without_commas('cell'), MONEY_TYPE)} AS figure",
        )
    )


def six_month_summary(
    rows: DataFrame, layout: ReportLayout = ReportLayout()
) -> DataFrame:
    """Extract the monthly rows between this section's title and the next, dropping headings (rows with no metrics)."""
    return (
        rows.where(f"section_no = {SIX_MONTH_SECTION} AND is_main")
        .transform(
            pages.rows_from,
            f"contains(get(cells, 0), {literal(layout.titles[SIX_MONTH_SECTION])})",
        )
        .transform(pages.compact_cells)
        .transform(pages.clean_cells, single_spaced)
        .transform(
            pages.rows_until,
            f"array_contains(cells, {literal(layout.six_month_end)})",
            inclusive=True,
        )
        .where(f"size(cells) = {1 + len(MONTHLY_METRICS)}")
        .selectExpr(
            *REPORT_COLUMNS,
            *POSITION_COLUMNS,
            f"{without_commas('get(cells, 0)')} AS month_label",
            *(
                f"{parse_number(without_commas(f'get(cells, {index})'), MONEY_TYPE)} AS {name}"
                for index, name in enumerate(MONTHLY_METRICS, start=1)
            ),
        )
        .where(f"coalesce({comma_join(MONTHLY_METRICS)}) IS NOT NULL")
    )
