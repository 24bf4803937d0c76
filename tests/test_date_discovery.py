"""Test date parsing without configured formats against a pure Python reference implementation."""

from __future__ import annotations

import random
import re
from datetime import date, datetime

from bourselake.functions.dates import FULL_MONTH_NAMES
from bourselake.operators.date_orders import (
    FIELD_ORDERS,
    infer_field_orders,
    with_parsed_date,
)
from bourselake.plans.ingest import daily
from bourselake.plans.landing.feed import FEED_ERRORS, read_landing
from bourselake.plans.quotes.summary import (
    READY_MARKET,
    SummaryLayout,
    build_summary_feed,
)
from bourselake.plans.reports.sections import SECTION_TITLES, ReportLayout
from bourselake.plans.reports.tables import BOARD_MEETINGS, build_report_feed
from bourselake.sources.tables import read_table
from tests.builders import (
    write_source_tables,
    make_df,
    grid,
    make_landing_file,
    pages,
    make_quote_line,
    make_summary_archive,
    collect_sorted,
)

MONTHS = {
    name[:size]: str(number)
    for number, name in enumerate(FULL_MONTH_NAMES.split(","), 1)
    for size in (3, None)
}
DATE_TOKENS = "0 1 02 2 9 12 13 24 29 30 31 00 003 0000 1900 2024 20240 99999999999 feb MAY June Sept x ١٢".split()


def read(text: str | None, field_order: str) -> date | None:
    tokens = re.findall("[0-9]+|[A-Za-z]+", text or "")
    try:
        fields = dict(zip(field_order, tokens, strict=True))
        year = fields["Y"]
        month = MONTHS.get(fields["M"].upper(), fields["M"])
        day = fields["D"]
        parsed_date = date(int(year) + 2000 * (len(year) == 2), int(month), int(day))
    except (ValueError, OverflowError):
        return None
    return (
        parsed_date
        if len(year) in (2, 4) and len(month) <= 2 and len(day) <= 2
        else None
    )


def test_infers_field_order_that_parses_most_dates_per_file(spark, without_broadcasts):
    rng, rows, expected = random.Random(5), [], []
    for file_id in range(1500):
        separators, token_counts = ["", ".", "/", " - ", ", ", "é"], (2, 3, 3, 3, 3, 4)
        texts = [
            rng.choice(separators).join(
                rng.choices(DATE_TOKENS, k=rng.choice(token_counts))
            )
            for _ in range(4)
        ] + [None]
        parsed_counts = [
            sum(read(text, field_order) is not None for text in texts)
            for field_order in FIELD_ORDERS
        ]
        best_order = (
            FIELD_ORDERS[parsed_counts.index(max(parsed_counts))]
            if any(parsed_counts)
            else None
        )
        is_ambiguous = (
            any(parsed_counts) and parsed_counts.count(max(parsed_counts)) > 1
        )
        rows += [(file_id, *line) for line in enumerate(texts)]
        expected += [
            (
                file_id,
                line_no,
                best_order,
                is_ambiguous,
                best_order and read(text, best_order),
            )
            for line_no, text in enumerate(texts)
        ]
    lines_df = make_df(spark, "file int, line_no int, text string", rows)
    parsed_df = with_parsed_date(
        lines_df,
        infer_field_orders(lines_df, ["file"], "text"),
        ["file"],
        "text",
        "day",
    )
    assert (
        collect_sorted(parsed_df, "file", "line_no", "field_order", "ambiguous", "day")
        == expected
    )
    assert len({row[2:4] for row in expected}) == 6


def test_summaries_and_meetings_load_without_configured_date_formats(
    spark, warehouse, tmp_path
):
    summary_dates = {1: "2025/1/2", 2: "1.2.2025", 3: "today"}
    meeting_dates = {4: "January 10, 2025", 5: "10-Jan-25"}
    data_dir = write_source_tables(
        tmp_path,
        landing_files=[
            *(
                make_landing_file(
                    file_id,
                    "a.Z",
                    make_summary_archive(make_quote_line(date_text, "A", 5)),
                )
                for file_id, date_text in summary_dates.items()
            ),
            *(make_landing_file(file_id, "quote.pdf") for file_id in meeting_dates),
        ],
        doc_pages=[
            page
            for file_id in meeting_dates
            for page in pages(file_id, "Contents", SECTION_TITLES[5])
        ],
        doc_grid=[
            row
            for file_id, date_text in meeting_dates.items()
            for row in grid(
                file_id, 2, [["No.", "Date", "Time"], ["1", date_text, "11:00"]]
            )
        ],
    )
    feeds = build_summary_feed(SummaryLayout(date_formats=())), build_report_feed(
        ReportLayout(date_formats=())
    )
    with warehouse.load() as load:
        daily.ingest_new_files(load, read_landing(spark, data_dir), feeds)
    assert (
        collect_sorted(load.read(READY_MARKET), "trade_date")
        == [(date(2025, 1, 2),)] * 2
    )
    assert (
        collect_sorted(load.read(BOARD_MEETINGS), "meeting_at")
        == [(datetime(2025, 1, 10, 11),)] * 2
    )
    assert collect_sorted(load.read(FEED_ERRORS), "file_id", "reason") == [
        (2, "ambiguous_dates"),
        (3, "no_readable_date"),
        (3, "undated_line"),
        (5, "ambiguous_dates"),
    ]
