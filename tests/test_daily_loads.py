"""Tests for rerunning the daily ingest and reloading the tables built from its feeds."""

from __future__ import annotations

import random
from datetime import date

import pytest

from bourselake.plans.ingest import daily, facts, intake, redownloads
from bourselake.plans.landing.feed import FEED_ERRORS, load_feed, read_landing
from bourselake.plans.master import hierarchy
from bourselake.plans.off_market.trades import (
    BROKER_TRADES,
    OFF_MARKET_FEED,
    TradeLayout,
    off_market_trades,
)
from bourselake.plans.quotes.summary import (
    MARKET_SUMMARY_FEED,
    READY_MARKET,
    SummaryLayout,
    summary_quotes,
)
from bourselake.plans.reports import queries, sections, series
from bourselake.plans.reports.tables import BOARD_MEETINGS, REPORT_FEED
from bourselake.sources.documents import DOC_META, Document
from bourselake.sources.downloads import list_downloads
from bourselake.sources.tables import read_table, read_tables
from tests.builders import (
    EARLY_ARRIVAL,
    LATE_ARRIVAL,
    make_zip_archive,
    write_source_tables,
    grid,
    make_landing_file,
    make_off_market_file,
    out_of_reach,
    pages,
    make_quote_line,
    make_summary_archive,
    collect_sorted,
    write_files,
)
from tests.plans import get_physical_plan

TRADE_LINE = "02-Jan-25,03-Jan-25,(+) 007 (-) 120,A,,5,2.50,12"


def make_summary_file(file_id: int, day: str, close: int, **kwargs) -> dict:
    return make_landing_file(
        file_id,
        f"mkt_summary{day}.Z",
        make_summary_archive(make_quote_line(day, "A", close)),
        **kwargs,
    )


def make_report(
    file_id: int, day: str, cell_value: str, arrived_at=EARLY_ARRIVAL
) -> dict[str, list]:
    """Return the source rows of a report with one meeting and one monthly summary, both containing `cell_value`."""
    meetings_title, months_title = (
        sections.SECTION_TITLES[section_no] for section_no in (5, 13)
    )
    meeting_rows = [
        ["No.", "Symbol", "Date", "Time", "Subject"],
        ["1", "A", "10-Jan-2025", "11:00", cell_value],
    ]
    return {
        "landing_files": [
            make_landing_file(
                file_id, "quote.pdf", None, arrived_at, created=f"D:{day}"
            )
        ],
        "doc_pages": pages(file_id, "Contents", meetings_title, months_title),
        "doc_grid": grid(file_id, 2, meeting_rows)
        + grid(file_id, 3, [[months_title], ["Dec 2024", cell_value, *"11111"]]),
    }


def test_invalid_files_are_rejected_with_reasons_and_can_be_retried(
    spark, warehouse, tmp_path
):
    files = [
        make_summary_file(1, "2025-01-02", 5),
        make_landing_file(
            2, "omts2025-01-02.csv", make_off_market_file([TRADE_LINE, "a footnote"])
        ),
        make_landing_file(3, "cut.Z", make_summary_archive("x")[:-9]),
        make_landing_file(4, "other.Z", make_zip_archive({"notes.txt": ""})),
        make_landing_file(5, "omts.csv", b""),
        make_landing_file(6, "fut_opn_int.xls"),
        make_landing_file(7, "indhist2025-01-02.xls"),
        make_landing_file(8, "quote.pdf"),
        make_landing_file(9, "notes.txt", b"x"),
    ]
    with warehouse.load() as load:
        daily.ingest_new_files(
            load,
            read_landing(spark, write_source_tables(tmp_path, landing_files=files)),
        )
    assert collect_sorted(load.read(daily.REJECTED_FILES), "file_id", "reason") == [
        (3, "archive_unreadable"),
        (4, "archive_no_member"),
        (5, "no_rows"),
        (6, "missing_sheet"),
        (7, "missing_header"),
        (8, "undecoded"),
    ]
    quote_files = load.read(READY_MARKET).inputFiles()

    write_source_tables(
        tmp_path,
        doc_grid=grid(7, 1, [["SYMBOL", "IDX WT %", "ORD SHARES"], ["A", "1", "1"]]),
    )
    with warehouse.load() as load:
        daily.ingest_new_files(
            load, read_landing(spark, str(tmp_path)), retry_rejected=True
        )
    assert collect_sorted(load.read(daily.LOADED_FILES), "file_id") == [
        (1,),
        (2,),
        (7,),
    ]
    assert collect_sorted(load.read(daily.REJECTED_FILES), "file_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (8,),
    ]
    assert collect_sorted(load.read(FEED_ERRORS), "file_id", "line") == [
        (2, "a footnote"),
        (3, None),
        (4, None),
        (6, None),
        (8, None),
    ]
    assert collect_sorted(load.read(BROKER_TRADES), "buyer", "seller", "company") == [
        ("007", "120", None)
    ]
    assert load.read(READY_MARKET).inputFiles() == quote_files

    with warehouse.load() as rerun:
        daily.ingest_new_files(rerun, read_landing(spark, str(tmp_path)))
    for table in (*daily.DAILY_TABLES, *daily.OUTCOME_TABLES, FEED_ERRORS):
        assert set(rerun.read(table).inputFiles()) == set(load.read(table).inputFiles())


def test_reload_date_overwrites_only_the_target_date(spark, warehouse, tmp_path):
    initial_files = [
        make_summary_file(1, "2025-01-02", 2),
        make_summary_file(2, "2025-01-03", 3),
        make_summary_file(3, "2025-01-03", 3),
    ]
    corrected_files = [
        make_summary_file(2, "2025-01-03", 4),
        make_summary_file(5, "2025-01-06", 6),
    ]
    initial_landing = read_landing(
        spark, write_source_tables(tmp_path / "earlier", landing_files=initial_files)
    )
    corrected_landing = read_landing(
        spark, write_source_tables(tmp_path / "now", landing_files=corrected_files)
    )
    with warehouse.load() as load:
        daily.ingest_new_files(load, initial_landing, [MARKET_SUMMARY_FEED])
    with out_of_reach(
        warehouse.read(READY_MARKET), lambda path: "2025-01-03" not in path
    ), warehouse.load() as load:
        daily.reload_date(load, corrected_landing, date(2025, 1, 3))
    assert collect_sorted(warehouse.read(READY_MARKET), "file_id", "close_price") == [
        (1, 2),
        (2, 4),
    ]
    assert collect_sorted(warehouse.read(daily.LOADED_FILES), "file_id") == [(1,), (2,)]


def test_reloading_report_replaces_its_rows(spark, warehouse, tmp_path):
    for subject in ("1", "2"):
        landing = read_landing(
            spark,
            write_source_tables(
                tmp_path / subject, **make_report(1, "20250102", subject)
            ),
        )
        load = load_feed(warehouse, landing, REPORT_FEED)
    assert collect_sorted(load.read(BOARD_MEETINGS), "report_date", "subject") == [
        (date(2025, 1, 2), "2")
    ]


def test_late_arriving_report_does_not_overwrite_newer_data(spark, warehouse, tmp_path):
    for rows in (
        make_report(1, "20250103", "3"),
        make_report(2, "20250102", "2", LATE_ARRIVAL),
    ):
        landing = read_landing(spark, write_source_tables(tmp_path, **rows))
        section_rows = sections.extract_section_rows(landing)
        stocks_df = read_table(spark, str(tmp_path), "stocks")
        with warehouse.load() as load:
            series.upsert_meetings(
                load, sections.board_meetings(section_rows), stocks_df
            )
            series.upsert_monthly_summaries(
                load, sections.six_month_summary(section_rows)
            )
    assert collect_sorted(
        load.read(series.MEETING_CALENDAR),
        "subject",
        "day(first_announced)",
        "day(last_announced)",
    ) == [("3", 2, 3)]
    assert collect_sorted(
        load.read(series.MONTHLY_SUMMARY), "listed_capital", "restated"
    ) == [(3, True)]


def test_reloading_entities_leaves_no_duplicates_or_orphans(spark, warehouse, tmp_path):
    for country_id in (1, 2):
        data_dir = write_source_tables(
            tmp_path / str(country_id),
            places=[{"place_id": 1, "place_kind": "country"}],
            exchanges=[{"exchange_id": 5, "country_id": country_id}],
            industries=[{"industry_id": 6, "exchange_id": 5}],
        )
        master_entities = hierarchy.extract_master_entities(
            *read_tables(spark, data_dir, "places", "exchanges", "industries", "stocks")
        )
        hierarchy.load_hierarchy(
            warehouse,
            master_entities
            | hierarchy.extract_report_entities(
                read_landing(spark, data_dir), master_entities
            ),
        )
    assert collect_sorted(warehouse.read(hierarchy.COUNTRY.table), "country_id") == [
        (1,)
    ]
    assert collect_sorted(warehouse.read(hierarchy.INDUSTRY.table)) == []
    assert collect_sorted(
        warehouse.read(hierarchy.REJECTED_ENTITIES), "entity", "inline(faults)"
    ) == [
        ("exchange", "country", 2, "unknown_parent"),
        ("industry", "exchange", 5, "rejected_parent"),
    ]


def test_document_can_be_reingested_after_decode_failure(spark, warehouse, tmp_path):
    def failing_decoder(*_):
        raise ValueError("unknown layout")

    listing = list_downloads(
        spark, write_files(tmp_path / "downloads", {"quote.pdf": "x"}), exchange_id=4
    )
    for decoder in (failing_decoder, lambda *_: Document("D:20250102")):
        with warehouse.load() as load:
            intake.ingest_new_downloads(load, listing, decoder, retry_failed=True)
    assert collect_sorted(
        warehouse.read(intake.LANDING_FILES), "creation_date_raw"
    ) == [("D:20250102",)]
    assert collect_sorted(warehouse.read(DOC_META), "error") == [(None,)]


@pytest.mark.parametrize("read", [summary_quotes, off_market_trades])
def test_large_input_is_scanned_once_without_dropping_files(spark, tmp_path, read):
    files = [
        make_summary_file(1, "2025-01-02", 5),
        make_landing_file(2, "omts.csv", make_off_market_file([TRADE_LINE])),
    ]
    unrelated_file = make_landing_file(
        3, "stray.bin", random.Random(1).randbytes(5 << 20)
    )
    data_dir = write_source_tables(
        tmp_path,
        landing_files=[
            *({**file, "size_bytes": None} for file in files),
            unrelated_file,
        ],
    )
    df = read(read_landing(spark, data_dir).files)
    assert get_physical_plan(df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(df)
    assert collect_sorted(df, "symbol") == [("A",)]


def test_preview_rejected_files_does_not_write_daily_tables(
    spark, tmp_path, written_plans
):
    data_dir = write_source_tables(
        tmp_path,
        landing_files=[
            make_summary_file(1, "2025-01-02", 5),
            make_landing_file(2, "cut.Z", b"PK"),
        ],
    )
    rejected_df = daily.preview_rejected_files(read_landing(spark, data_dir))
    assert collect_sorted(rejected_df, "file_id", "reason") == [
        (2, "archive_unreadable")
    ]
    assert not any("file_bytes" in plan for plan in written_plans)


def test_latest_download_supersedes_earlier_versions_even_if_rejected(
    spark, warehouse, tmp_path
):
    downloads = [
        make_landing_file(
            2, "omts2025-01-02 (1).csv", make_off_market_file([TRADE_LINE] * 2)
        ),
        make_landing_file(1, "omts2025-01-02.csv", make_off_market_file([TRADE_LINE])),
        make_landing_file(0, "omts2025-01-02 (2).csv", b"", arrived_at=LATE_ARRIVAL),
    ]
    snapshots = []
    for download in downloads:
        landing = redownloads.strip_copy_suffixes(
            read_landing(spark, write_source_tables(tmp_path, landing_files=[download]))
        )
        with warehouse.load() as load:
            redownloads.merge_downloads(load, landing, [OFF_MARKET_FEED])
        snapshots.append(
            [
                collect_sorted(load.read(table), "file_id")
                for table in (BROKER_TRADES, *daily.OUTCOME_TABLES)
            ]
        )
    assert snapshots == [[[(2,), (2,)], [(2,)], []]] * 2 + [[[], [], [(0,)]]]


def test_reloading_daily_facts_releases_quarantined_rows_without_duplicates(
    spark, warehouse, tmp_path
):
    trades = make_off_market_file([TRADE_LINE, TRADE_LINE.replace(",A,", ",B,")])
    write_source_tables(
        tmp_path,
        landing_files=[make_landing_file(1, "omts2025-01-02.csv", trades)],
        exchanges=[{"exchange_id": 1}],
    )
    for stock_id, symbol, expected_outcomes in [
        (7, "A", [(None, "unknown_stock")]),
        (6, "B", [(6, "stored")]),
    ]:
        data_dir = write_source_tables(
            tmp_path, stocks=[{"stock_id": stock_id, "symbol": symbol}]
        )
        with warehouse.load() as load:
            facts.load_daily_facts(
                load,
                read_landing(spark, data_dir),
                *read_tables(spark, data_dir, "stocks", "exchanges"),
            )
        assert collect_sorted(
            facts.read_fact_outcomes(load), "stock_id", "outcome"
        ) == [*expected_outcomes, (7, "stored")]


def test_formats_markers_and_futures_codes_are_configurable(spark, tmp_path):
    files = [
        make_landing_file(
            1,
            "a.Z",
            make_zip_archive(
                {"list.txt": make_quote_line("02.01.2025", "A", 5, sector=9)}
            ),
        ),
        make_landing_file(2, "a.csv", b"OWN\n2025/1/2,,007,A"),
    ]
    files = read_landing(
        spark, write_source_tables(tmp_path, landing_files=files)
    ).files
    quotes_df = summary_quotes(
        files, SummaryLayout("list.txt", ("dd.MM.yyyy",), futures_codes=(9,))
    )
    assert collect_sorted(quotes_df, "trade_date", "market") == [
        (date(2025, 1, 2), "futures")
    ]
    trades_df = off_market_trades(files, TradeLayout(0, "OWN", ("yyyy/M/d",)))
    assert collect_sorted(trades_df, "trade_date", "trade_kind") == [
        (date(2025, 1, 2), "cross")
    ]
