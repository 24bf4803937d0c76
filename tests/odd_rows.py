"""Synthetic edge-case rows that the query tests add to the sample tables."""

from __future__ import annotations

import random
from datetime import date, timedelta

from bourselake.plans.reports.sections import (
    MACRO_END_MARKER,
    SECTION_TITLES,
    SIX_MONTH_END_MARKER,
)
from tests.builders import (
    EARLY_ARRIVAL,
    LATE_ARRIVAL,
    make_zip_archive,
    make_price_bar,
    make_flow_line,
    make_flow_file,
    grid,
    make_landing_file,
    make_off_market_file,
    pages,
    make_price_file,
    make_quote_line,
    make_summary_archive,
)

EXCHANGE_ID = 7001
MACRO, MEETINGS, SECTORS, SIX_MONTHS = SECTION_TITLES.values()
MAX_BIGINT = str(2**63 - 1)
EDGE_CASE_NUMBERS = (
    "1e5",
    "+1",
    ".5",
    "5.",
    "1,000",
    " 7\t",
    "2.5",
    "-2.5",
    "0.00005",
    "NaN",
    "-",
    " ",
    "0",
    "٣",
    "9" * 15,
    "9" * 25,
    MAX_BIGINT,
)


def _make_flow_tables() -> dict[str, list[dict]]:
    """Build flow tables with misplaced totals, duplicate or reordered days, and invalid amounts, labels and paths."""
    a = make_flow_line("ODD FUNDS", "X1", "REGULAR")
    b = make_flow_line("ODD FUNDS", "X2", "REGULAR", "(7)")
    subtotal = (None, None, None, "TOTAL", "6", "61", "(2)", "(40)", "4", "3", "3")
    grand_total = (" ", "---", "---", "GRAND-TOTAL", *subtotal[4:])
    no_data = (None, None, None, None, *["0"] * 7)
    amounts = (
        *EDGE_CASE_NUMBERS,
        "(1,234.56789)",
        "(-5)",
        "(12",
        "Rs. 12",
        "12%",
        "1.2.3",
        "5-",
        "(1)(2)",
        "()",
        None,
    )
    markets = (
        "FUTURE CONTRACT-jan",
        "FUTURE CONTRACT-JANB",
        "A FUTURE CONTRACT-DEC B",
        "FUTURE CONTRACT-",
        " ",
        " LOT\t",
    )
    files = {
        "fipi/2024/1-3-2024fipi.csv": [
            a,
            b,
            subtotal,
            subtotal,
            (*a[:3], *subtotal[3:]),
            b,
            grand_total,
            a,
        ],
        "fipi/2024/04-03-2024FIPI.csv": [a, b, b, a],
        "fipi/2024/05-03-2024FIPI.csv": [b, a, a, b],
        "fipi/2024/06-03-2024FIPI.csv": [a, b, b, a],
        "fipi/other/04-03-2024Fipi (1).csv": [a, b, b, a],
        "lipi/2024/06-03-2024Lipi.csv": [a, b, b, a, (None, *grand_total[1:])],
        "lipi/2024/07-03-2024Lipi.csv": [no_data, subtotal, grand_total],
        "lipi/2024/08-03-2024Lipi.csv": [(*a[:4], *[amount] * 7) for amount in amounts]
        + [subtotal],
        "lipi/2024/30-12-2024Lipi.csv": [
            make_flow_line("\tODD FUNDS ", " X1", market) for market in (*markets, None)
        ],
        "lipi/2025/02-01-2025Lipi.csv": [
            make_flow_line(client, "X9", "REGULAR")
            for client in (None, "  ", "odd funds")
        ],
        **dict.fromkeys(
            (
                "fipi/2024/31-02-2024Fipi.csv",
                "fipi/2024/01-03-24Fipi.csv",
                "fipi/2024/01-03-2024Lipi.csv",
                "fipi/2024/ 01-03-2024Fipi.csv",
                "fipi/2024/001-03-2024Fipi.csv",
                "fipi/2024/01-03-2024 Fipi.csv",
                "FIPI/2024/01-03-2024Fipi.csv",
                "fipi/01-03-2024Fipi.csv",
                "fipi/a/b/01-03-2024Fipi.csv",
                "fipi/2024/01-03-2024Fipi.CSV",
            ),
            [a, subtotal],
        ),
    }
    rows = [
        row
        for path, lines in files.items()
        for row in make_flow_file(path, lines, EXCHANGE_ID)
    ]
    rows += make_flow_file(
        "fipi/2024/05-03-2024Fipi (1).csv", [no_data], EXCHANGE_ID, LATE_ARRIVAL
    )
    keys = (
        ("client_type", " ODD FUNDS"),
        ("client_type", "ODD FUNDS\n"),
        ("sector", "X1"),
        ("sector", "X2"),
        ("sector", None),
    )
    lookups = [
        {"lookup_id": lookup_id, "lookup_kind": kind, "lookup_key": key}
        for lookup_id, (kind, key) in enumerate(keys, 900)
    ]
    # These combinations reference missing market types; new market types must not be linked to them.
    orphaned_combos = [
        {
            "combo_id": missing_id,
            "client_type_id": 901,
            "market_type_id": missing_id,
            "sector_id": 902,
            "added_date": EARLY_ARRIVAL.date(),
        }
        for missing_id in range(905, 1100)
    ]
    return {"flow_rows": rows, "flow_lookups": lookups, "flow_combos": orphaned_combos}


def _make_price_tables() -> dict[str, list[dict]]:
    """Build correlated, flat, rising and one-day series, duplicated malformed lines, revisions and orphaned stocks."""
    days = [
        (date(2024, 7, 1) + timedelta(days=offset)).isoformat()
        for offset in range(140)
        if offset % 7 < 5
    ]
    rng = random.Random(5)
    base_closes = [rng.randrange(900, 1100) for _ in days]
    closes_by_symbol = {
        "ODDA": base_closes,
        "ODDB": [2 * close for close in base_closes],
        "ODDC": [3 * close for close in base_closes],
        "FLAT": [5] * len(days),
        "RISE": range(1, len(days) + 1),
        "ONCE": [7],
    }
    rows = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in make_price_file(
            f"{symbol}.csv",
            [make_price_bar(symbol, day, close) for day, close in zip(days, closes)],
        )
    ]
    edge_case_dates = (
        " 03-jUN-2024\t",
        "4-Jun-2024",
        "31-Jun-2024",
        "05-June-2024",
        "2024-6-6",
        "2024-06-07 ",
        "29-Feb-2023",
        "29-Feb-2024",
        "2022-02-01",
        "2024-06-10x",
        None,
    )
    malformed_bars = [
        make_price_bar("JUNK", day, number, number)
        for day, number in zip(days, EDGE_CASE_NUMBERS)
    ]
    malformed_bars += [
        make_price_bar("JUNK", day, 9, MAX_BIGINT) for day in edge_case_dates
    ]
    symbol_variant_bars = [
        make_price_bar(symbol, days[0], 1)
        for symbol in ("junk", " JUNK\t", None, "jünk")
    ]
    rows += 2 * make_price_file("JUNK_1.csv", malformed_bars + symbol_variant_bars)
    rows += make_price_file(
        "JUNK_2.csv",
        [
            make_price_bar("JUNK", days[6], "2.50", 3),
            make_price_bar("JUNK", days[5], None),
        ],
        LATE_ARRIVAL,
    )
    rows += make_price_file(
        "JUNK_0.csv",
        [make_price_bar("JUNK", days[6], 1), make_price_bar("JUNK", "2022-01-03", 20)],
        LATE_ARRIVAL,
    )
    stocks = [
        {
            "stock_id": stock_id,
            "symbol": symbol,
            "industry_id": 7001,
            "facts": {"shares": 1000},
        }
        for stock_id, symbol in enumerate(
            ("JUNK", *closes_by_symbol, "JUNK", None), start=7001
        )
    ]
    stocks += [
        {"stock_id": 7050},
        {"stock_id": 7051, "industry_id": 7002},
        {"stock_id": 7052, "industry_id": 7999},
    ]
    return {"price_rows": rows, "stocks": stocks}


def _make_text_files() -> list[dict]:
    """Build files with irregular lines, round-trip trades, a long broker chain, corrupt archives and unusual names."""
    first_archive = make_summary_archive(
        make_quote_line("02JAN2025", "ODDA", 11),
        make_quote_line(" 2025-01-02 ", " ODDA\t", 12),
        make_quote_line("02jan2025", "ODDB", "10.000004", sector="x"),
        make_quote_line("02JAN2025", "ODDA-JAN", 13, sector="0040"),
        make_quote_line("02JAN2025", "ODDA-X-JAN", 0, sector="40.6"),
        make_quote_line("02JAN2025", "ODDA-X", 3, volume=-5),
        make_quote_line("02JAN2025", "NOHYPHEN", 3, sector=41),
        make_quote_line("02JAN2025", "-JAN", 3, sector=41),
        make_quote_line("02JAN2025", " ", 3),
        make_quote_line("30FEB2025", "ODDA", 3),
        "",
        "02JAN2025",
        '02JAN2025|"NEW|601|"Quoted, Ltd.\r',
        *(
            make_quote_line("31DEC2024", f"N{index}", number, volume=number)
            for index, number in enumerate(EDGE_CASE_NUMBERS)
        ),
    )
    second_archive = make_summary_archive(
        make_quote_line("03JAN2025", "ODDA", 9, 12),
        make_quote_line("03JAN2025", "ODDC", 9, volume=MAX_BIGINT),
        make_quote_line("03JAN2025", "ODDA-JAN", 9, 13, 40),
    )
    format_trade = "{},06-Jan-25,(+) 901 (-) 902,ODDA,A,10,5,50".format
    format_reverse_trade = "{},06-Jan-25,(+) 902 (-) 901,ODDA,A,10,6,60".format
    trades = make_off_market_file(
        [
            format_trade("20-Dec-24"),
            format_trade("20-Dec-24"),
            format_reverse_trade("20-Dec-24"),
            format_trade("27-dec-24"),
            format_reverse_trade(" 04-Jan-25 "),
            '"02-Jan-25","01-Jan-25","(+) 903 (-) 902"," ODDA","A ""B"", C",3,1.5,9,extra',
            '02-Jan-25,never,(+)  903 (-) 904,ODDA,back\\slash "inside",,x,',
            '02-Jan-99,,(+) 903 (-) 903,"",,1,1,1',
            "02-Jan-25",
            "2-Jan-25,,(+) 1 (-) 2,ODDA,A,1,1,1",
            "CROSSING,,",
            f"02-Jan-25,,,ODDA,A,{MAX_BIGINT},1,1",
            '02-Jan-25,,,ODDA,"' + "long, " * 5000 + '"' + "," * 30000,
            *(
                f"02-Jan-25,06-Jan-25,(+) {code} (-) {code + 1},JUNK,J,1,1,1"
                for code in range(910, 950)
            ),
        ],
        [
            "02-Jan-25,02-Jan-25, 901 ,ODDA,A,1,1,1",
            "CROSS",
            "02-Jan-25,02-Jan-25,,ODDA-X,A,1,1,1",
        ],
    )
    line = "03-Jan-25,03-Jan-25,901,ODDA,A,1,1,1"
    contents = {
        "mkt_summary2025-01-02.Z": first_archive,
        "mkt_summary2025-01-06.z": first_archive,
        "mkt_summary2025-01-03.Z": second_archive,
        "cut2025-01-03.Z": first_archive[:-9],
        "flipped2025-01-03.Z": first_archive[:60]
        + bytes([first_archive[60] ^ 255])
        + first_archive[61:],
        "other2025-01-03.Z": make_zip_archive(
            {"é.txt": "", "Closing11.lis": "x", "a/closing11.lis": "x"}
        ),
        "empty2025-01-03.Z": make_summary_archive(),
        "null2025-01-03.Z": None,
        "omts2025-01-02.csv": trades,
        "omts2025-01-03.CSV": f'CROSS\r\n{line}\r\n\r\n\r\n{line}\r\n" CROSS",x\r\n{line}'.encode(),
        "omts2025-01-13.csv": b"",
        "omts.csv": None,
        **dict.fromkeys(
            (
                ".csv",
                "a.",
                "..z",
                "Ünï 2025-02-30 01-Jan-2025.ÄB",
                "12025-01-0925-01-10",
                "x08-jan-2025",
            ),
            b"x",
        ),
    }
    files = [
        make_landing_file(file_id, name, content, EARLY_ARRIVAL, EXCHANGE_ID)
        for file_id, (name, content) in enumerate(contents.items(), -100)
    ]
    return [
        *files,
        make_landing_file(
            -200,
            "mkt_summary2025-01-02 (1).Z",
            make_summary_archive(make_quote_line("02JAN2025", "ODDB", "")),
            LATE_ARRIVAL,
            EXCHANGE_ID,
        ),
    ]


def _make_workbooks() -> tuple[list[dict], list[dict]]:
    """Build workbooks with ragged rows, duplicate or missing headers, a missing sheet and irregular file names."""
    headings = [["heading"] * 8] * 6
    weights_header = ["ORD SHARES", "SYMBOL", None, "IDX WT %", "SYMBOL"]
    sheets = {
        "fut_opn_int2024-12-20.xls": (
            2,
            [*headings, [None, "ODDA-JAN", "", "5", "1,0", "-", "1.5", "1", None]],
        ),
        "fut_opn_int2025-01-02.xls": (
            2,
            [
                *headings,
                ["1", "ODDA-JAN", "C", *"71111"],
                ["1", "", "C", *"11111"],
                [],
                ["1"],
            ],
        ),
        "fut_opn_int2025-01-03.xls": (
            2,
            [
                *headings,
                ["1", "ODDA-JAN", "C", *"81111"],
                ["1", "ODDA-JAN", None, *"11111"],
            ],
        ),
        "fut_opn_int.xls": (2, [*headings, ["1", "ODDA-JAN", "C", *"11111"]]),
        "fut_opn_int2025-01-06.xls": (1, headings),
        "indhist30-Dec-2024.xls": (
            1,
            [
                weights_header,
                ["1", "ODDA", "", "60"],
                ["1", "ODDC", "", "40"],
                ["1", "ODDA", "", "50"],
            ],
        ),
        "xindhistindhist2025-01-02.a.xls": (
            1,
            [weights_header, ["1", "ODDA", "", "30"], ["x", "ODDB"], [], ["1", ""]],
        ),
        "2025-01-03.xls": (1, [weights_header, ["1", "ODDC", "", "1"]]),
        "indhist2025-01-06.xls": (1, [weights_header]),
        "Fut_opn_int2025-01-03.xls": (1, [["SYMBOL", "IDX WT %"], ["ODDA", "1"]]),
    }
    sheets_with_ids = list(enumerate(sheets.items(), -300))
    files = [
        make_landing_file(file_id, name, exchange_id=EXCHANGE_ID)
        for file_id, (name, _) in sheets_with_ids
    ]
    return files, [
        row
        for file_id, (_, (sheet, rows)) in sheets_with_ids
        for row in grid(file_id, sheet, rows)
    ]


def _make_report(file_id: int, cell_value: str) -> tuple[list[dict], list[dict]]:
    """Build a report with multi-section and untitled pages, merged cells, rows after end markers and invalid times."""
    page_rows = pages(
        file_id,
        MACRO + MEETINGS,
        MACRO,
        MEETINGS,
        None,
        f"x{MEETINGS}{MACRO}",
        SECTORS,
        SECTORS + SIX_MONTHS,
    )
    times = (
        "00:30",
        "23:59",
        "24:00",
        "12:00 AM",
        "12:30 PM",
        "13:00 PM",
        "9:00",
        " 09:00 ",
        "TBA",
        "",
    )
    macro = [
        ["Total", "1"],
        ["Market, Cap", None, "1,5.25", "", "-"],
        ["Market Cap", "2", "", "2"],
        [],
        ["Advancers", "2.5", "", " 1 "],
        [None, f"x {MACRO_END_MARKER}", "", "", ""],
        ["Total", "9", "", "9"],
    ]
    meetings = [
        [MEETINGS, None, None, None, None, None],
        ["Symbol", "Time", "Date", "Symbol", "City", "Subject"],
        *(["1", time, "10-jul-2024", "ODDA", "Oddtown", cell_value] for time in times),
        ["1", "10:00", "01-Jan-2020", "ONCE", "Oddland", ""],
        ["1", "10:00", "31-Jun-2024", "", "", ""],
        ["short"],
    ]
    sectors = [
        ["Sector Name", "Sector\nName", None, "Last\nIndex", "Sector Name"],
        ["1", " ODD, \nWORKS ", None, f" {cell_value},000", "x"],
        ["2", "short"],
    ]
    months = [
        ["Jan 2020", *"111111"],
        [None, SIX_MONTHS],
        [SIX_MONTHS],
        ["Month", *"abcdef"],
        [" feb\n 2020", None, cell_value, *"2222-"],
        ["March 2020", *"333333"],
        ["Apr 2020", *"4444444"],
        ["May 2020", *"55555", SIX_MONTH_END_MARKER.replace(" ", "\n ")],
        ["Jun 2020", *"666666"],
    ]
    grid_rows = grid(file_id, 2, macro) + grid(
        file_id, 2, [["Neutral", "1", "", "1"]], 1, False
    )
    grid_rows += grid(file_id, 3, meetings) + grid(
        file_id, 4, [["No.", "Company"], ["1", "Only"]]
    )
    grid_rows += grid(file_id, 5, [[], []])
    grid_rows += grid(file_id, 6, sectors) + grid(file_id, 6, sectors[1:], 1, False)
    grid_rows += grid(file_id, 7, sectors, 0, False) + grid(file_id, 7, months, 1)
    return page_rows, grid_rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows by source table; their ids do not occur in the sample tables."""
    workbooks, sheet_rows = _make_workbooks()
    reports = [
        make_landing_file(
            -401,
            "quote2025-01-03.pdf",
            None,
            EARLY_ARRIVAL,
            EXCHANGE_ID,
            "D:20250103120000+05'00'",
        ),
        make_landing_file(
            -402, "quote2025-01-02.PDF", None, LATE_ARRIVAL, EXCHANGE_ID, "D:20250102"
        ),
        make_landing_file(
            -403,
            "quote2025-01-06.pdf",
            None,
            LATE_ARRIVAL,
            EXCHANGE_ID + 1,
            "D:20250230",
        ),
    ]
    contents = [
        _make_report(report["file_id"], str(index))
        for index, report in enumerate(reports)
    ]
    return {
        **_make_flow_tables(),
        **_make_price_tables(),
        "landing_files": [
            *_make_text_files(),
            *workbooks,
            *reports,
            make_landing_file(-404, "undecoded.pdf", exchange_id=EXCHANGE_ID + 2),
        ],
        "doc_pages": [page for page_rows, _ in contents for page in page_rows],
        "doc_grid": [
            *sheet_rows,
            *(row for _, grid_rows in contents for row in grid_rows),
        ],
        "places": [
            {"place_id": 7001, "place_kind": "country", "place_name": "Oddland"},
            {
                "place_id": 7002,
                "place_kind": "city",
                "place_name": "Oddtown",
                "country_id": 7001,
            },
            {
                "place_id": 7003,
                "place_kind": "region",
                "place_name": "Oddtown",
                "country_id": 7001,
            },
        ],
        "exchanges": [
            {"exchange_id": EXCHANGE_ID, "country_id": 7001},
            {"exchange_id": EXCHANGE_ID + 1, "country_id": 7002},
        ],
        "industries": [
            {
                "industry_id": 7001,
                "industry_code": 601,
                "industry_name": "ODD,  WORKS",
                "exchange_id": EXCHANGE_ID,
            },
            {"industry_id": 7002, "industry_code": 601, "exchange_id": EXCHANGE_ID + 1},
        ],
        "brokers": [
            {"member_code": "901 ", "member_name": "Zed"},
            {"member_code": "901", "member_name": "Abe"},
            {"member_code": "902"},
            {"member_name": "Nobody"},
        ],
    }
