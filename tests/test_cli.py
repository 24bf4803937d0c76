"""End-to-end CLI tests, from raw input folders to warehouse tables."""

from __future__ import annotations

from datetime import date

import pytest

from bourselake.cli.arguments import build_parser, main
from bourselake.plans.ingest.daily import LOADED_FILES, REJECTED_FILES
from bourselake.plans.ingest.intake import LANDING_FILES
from bourselake.plans.quotes.summary import READY_MARKET
from bourselake.sources.csv_folders import FLOW_HEADERS, PRICE_HEADERS
from bourselake.sources.documents import Document, GridRow
from tests.builders import (
    make_price_bar,
    write_source_tables,
    make_df,
    make_price_file,
    make_quote_line,
    make_summary_archive,
    collect_sorted,
    write_files,
)


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda command, *options: main(
        [command, *map(str, options), "--warehouse", warehouse.path]
    )


def test_daily_run_defaults_to_yesterday():
    assert build_parser(date(2025, 3, 1)).parse_args(
        ["daily-run", "--warehouse", "w"]
    ).date == date(2025, 2, 28)


def test_flows_loaded_from_csv_and_lookup_lists_are_queryable_with_sql(
    spark, run, tmp_path
):
    header = ",".join(FLOW_HEADERS)
    write_files(
        tmp_path,
        {
            "flows/fipi/2024/01-03-2024Fipi.csv": f'{header}\nFUNDS ,S1,Kilns,REGULAR,0,0,(1),(1),(1),(1),"(1,250)"\n',
            "clients.csv": ",name\n0,FUNDS \n",
            "lists/sectors.csv": ",SECTOR NAME,SEC CODE\n0,Kilns,S1\n1,,\n",
        },
    )
    input_args = ("--input", tmp_path / "no tables")
    run(
        "add-lookups",
        "client_type",
        tmp_path / "clients.csv",
        "--key-column",
        "name",
        *input_args,
    )
    audit_args = ("--load-date", "2025-03-01", "--user", 8)
    run(
        "load-flows",
        "--folder",
        tmp_path / "flows",
        "--exchange-id",
        3,
        *audit_args,
        *input_args,
    )
    run("load-lookup-lists", "--folder", tmp_path / "lists", *audit_args, *input_args)
    run(
        "sql",
        "SELECT exchange_id, usd, added_date, added_by FROM flow_fact",
        "--output",
        tmp_path / "result",
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        (3, -1250, date(2025, 3, 1), 8)
    ]


def test_daily_run_ingests_downloads_and_rejects_undecodable_files(
    run, warehouse, tmp_path, capsys
):
    downloads = {
        "mkt_summary2025-01-03.Z": make_summary_archive(
            make_quote_line("03JAN2025", "A", 5)
        ),
        "quote2025-01-03.pdf": "made-up junk",
    }
    folder_args = (
        "--folder",
        write_files(tmp_path / "downloads", downloads),
        "--exchange-id",
        "1",
    )
    # Any function that raises when called with a file name and bytes can serve as a failing decoder.
    run("daily-run", "--date", "2025-01-03", "--decoder", "operator:add", *folder_args)
    assert "needs_download" in capsys.readouterr().out
    assert collect_sorted(warehouse.read(READY_MARKET), "symbol") == [("A",)]
    assert collect_sorted(warehouse.read(REJECTED_FILES), "file_name", "reason") == [
        ("quote2025-01-03.pdf", "undecoded")
    ]
    main(["list-files", *folder_args])
    assert "market_summary" in capsys.readouterr().out


def decode_index_sheet(_: str, content: bytes) -> Document:
    rows = (["SYMBOL", "IDX WT %", "ORD SHARES"], ["A", "1", content.decode()])
    return Document(
        rows=[GridRow(1, 0, True, row_no, cells) for row_no, cells in enumerate(rows)]
    )


def test_missing_downloads_are_listed_up_to_the_target_date(spark, tmp_path):
    folder = write_files(tmp_path / "downloads", {"2/omts2025-01-03.csv": ""})
    main(
        [
            "missing-downloads",
            "--folder",
            folder,
            "--date",
            "2025-01-06",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    urls = collect_sorted(spark.read.parquet(str(tmp_path / "result")), "url")
    assert len(urls) == 5 and ("https://feeds.example/2/omts/2025-01-06.csv",) in urls


def test_query_command_prints_named_query_result(spark, sample_dir, capsys):
    main(["query", "flow_market_type_counts", "--input", sample_dir])
    assert "kind_row_count" in capsys.readouterr().out


def test_stream_downloads_infers_unconfigured_date_formats(
    run, warehouse, tmp_path, capsys
):
    folder = write_files(
        tmp_path / "in",
        {
            "mkt_summary2025-01-03.Z": make_summary_archive(
                make_quote_line("2025/1/3", "A", 5)
            )
        },
    )
    run("stream-downloads", "--folder", folder, "--exchange-id", 0, "--discover-dates")
    assert "mkt_summary2025-01-03.Z" in capsys.readouterr().out
    assert collect_sorted(
        warehouse.read(READY_MARKET), "exchange_id", "trade_date"
    ) == [(0, date(2025, 1, 3))]


def test_load_all_is_idempotent_per_load_date(spark, run, tmp_path):
    rows = {
        "price_rows": make_price_file("A.csv", [make_price_bar("A", "2025-01-02", 1)]),
        "stocks": [{"stock_id": 1, "symbol": "A"}],
    }
    data_dir = write_source_tables(tmp_path / "tables", **rows)
    for output_dir in (tmp_path / "first", tmp_path / "again"):
        run(
            "load-all",
            "--input",
            data_dir,
            "--load-date",
            "2025-03-01",
            "--output",
            output_dir,
        )
        assert collect_sorted(
            spark.read.parquet(str(output_dir)),
            "count(*)",
            "sum(rows_read)",
            "sum(rows_stored)",
        ) == [(7, 1, 1)]
