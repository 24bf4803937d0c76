"""Test the five feed readers on edge-case files against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from bourselake.plans.landing.feed import read_landing
from bourselake.plans.off_market.brokers import find_round_trips
from bourselake.plans.off_market.trades import off_market_trades
from bourselake.plans.quotes.summary import archive_report
from bourselake.plans.reports import sections
from tests.builders import write_source_tables, collect_sorted
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return read_landing(
        spark,
        write_source_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
    )


@pytest.fixture(scope="module")
def report(landing):
    return sections.extract_section_rows(
        landing.where("file_name = 'quote2025-01-02.PDF'")
    )


def test_unusual_file_names_are_catalogued(landing):
    assert collect_sorted(
        landing.files.where("size_bytes = 1"),
        "file_name",
        "extension",
        "feed",
        "file_date",
    ) == [
        ("..z", ".z", "market_summary", None),
        (".csv", "", "ignored", None),
        ("12025-01-0925-01-10", "", "ignored", date(2025, 1, 9)),
        ("a.", "", "ignored", None),
        ("x08-jan-2025", "", "ignored", date(2025, 1, 8)),
        ("Ünï 2025-02-30 01-Jan-2025.ÄB", ".äb", "ignored", None),
    ]


def test_corrupt_archives_are_reported_with_status(landing):
    statuses = collect_sorted(
        archive_report(landing.files.where("file_date = '2025-01-03'")),
        "left(file_name, 3)",
        "status",
    )
    assert dict(statuses) == {
        "cut": "unreadable",
        "fli": "unreadable",
        "nul": "unreadable",
        "oth": "no_member",
        "emp": "empty",
        "mkt": "ok",
    }


def test_trade_file_splits_only_on_section_header_after_preamble(landing):
    trades_df = off_market_trades(
        landing.files.where("file_name = 'omts2025-01-03.CSV'")
    )
    assert collect_sorted(trades_df, "line_no", "trade_kind") == [
        (5, "broker"),
        (7, "cross"),
    ]


def test_round_trips_match_reversals_within_seven_days(landing):
    round_trips = collect_sorted(
        find_round_trips(off_market_trades(landing.files)),
        "line_no",
        "reverse_line_no",
        "days_apart",
    )
    assert round_trips == [(7, 9, 0), (8, 9, 0), (9, 10, 7)]


def test_macro_view_deduplicates_labels_and_stops_at_end_marker(report):
    assert collect_sorted(
        sections.macro_view(report),
        "board",
        "market_cap",
        "advancers",
        "neutral",
        "total",
    ) == [
        ("GEM Board", None, 1, None, None),
        ("Main Board", Decimal("15.25"), 3, None, None),
    ]


def test_board_meetings_use_per_page_headers(report):
    meetings_df = sections.board_meetings(report).where(
        "page_no = 4 OR row_no IN (5, 7)"
    )
    assert collect_sorted(
        meetings_df, "page_no", "row_no", "symbol", "company", "meeting_at"
    ) == [
        (3, 5, "ODDA", None, datetime(2024, 7, 10)),
        (3, 7, "ODDA", None, None),
        (4, 1, None, "Only", None),
    ]


def test_sector_index_reads_all_tables_on_page(report):
    figures_df = sections.sector_index(report).where("page_no = 6")
    columns = [
        (3, "ODD  WORKS", "Last Index", 1000),
        (4, "ODD  WORKS", "Sector Name", None),
    ]
    expected = [(table_no, *column) for table_no in (0, 1) for column in columns]
    assert (
        collect_sorted(
            figures_df, "table_no", "column_no", "sector_name", "measure", "figure"
        )
        == expected
    )


def test_six_month_summary_is_bounded_by_section_titles(report):
    assert collect_sorted(
        sections.six_month_summary(report),
        "month_label",
        "listed_capital",
        "all_share_index",
    ) == [
        (" feb 2020", 1, None),
        ("March 2020", 3, 3),
        ("May 2020", 5, None),
    ]
