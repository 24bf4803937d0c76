"""Test the source readers on real folders, archives and documents."""

from __future__ import annotations

import sys
import zipfile
from contextlib import nullcontext
from types import SimpleNamespace

from bourselake.plans.landing.catalog import with_catalog_columns
from bourselake.sources import archives, csv_folders
from bourselake.sources.archives import read_member_lines
from bourselake.sources.csv_folders import read_flow_folders, read_price_folder
from bourselake.sources.documents import (
    DOC_GRID,
    DOC_META,
    DOC_PAGES,
    Document,
    GridRow,
    Page,
    decode_by_extension,
    summarize_decoding,
    store_documents,
)
from bourselake.sources.downloads import list_downloads
from bourselake.sources.listing import with_content
from bourselake.sources.tables import SOURCE_TABLES
from tests.builders import make_zip_archive, make_df, collect_sorted, write_files


def test_flow_reader_preserves_raw_text_and_line_numbers(spark, tmp_path):
    csv_text = (
        '"CLIENT TYPE","SEC CODE"\n" ","NA"\n"","a ""b"", c\\"\n"two\nlines","é "\n'
    )
    valid_path = "7/lipi/2024/1-3-2024Lipi (1)+%.csv"
    ignored_paths = (
        "7/lipi/top.csv",
        "7/lipi/2024/deep/a.csv",
        "7/lipi/2024/a.CSV",
        "7/other/2024/a.csv",
        "x/lipi/2024/a.csv",
    )
    root = write_files(
        tmp_path / "flows [a]", dict.fromkeys((valid_path, *ignored_paths), csv_text)
    )
    expected_lines = [(2, " ", "NA"), (3, None, 'a "b", c\\'), (4, "two\nlines", "é ")]
    for lines_df in (
        read_flow_folders(spark, root),
        read_flow_folders(spark, f"{root}/7", exchange_id=7),
    ):
        actual = collect_sorted(
            lines_df, "exchange_id", "file_path", "line_no", "client_type", "sec_code"
        )
        assert actual == [
            (7, valid_path.removeprefix("7/"), *line) for line in expected_lines
        ]


def test_price_reader_skips_only_first_header_per_file(spark, tmp_path):
    header = "Symbol,Date,Open,High,Low,Close,Volume"
    files = {
        "A B.csv": f"{header}\r\n b ,1\r\n{header}\r\n,,,,,,\r\n",
        "empty.csv": "",
        "year=1/a.csv": f"{header}\nx\n",
    }
    lines_df = read_price_folder(spark, write_files(tmp_path, files))
    assert collect_sorted(lines_df, "file_name", "line_no", "symbol") == [
        ("A B.csv", 2, " b "),
        ("A B.csv", 3, "Symbol"),
        ("A B.csv", 4, None),
    ]


def test_columns_are_resolved_from_per_file_headers(spark, tmp_path):
    files = {
        "a.csv": "\ufeffClose,Symbol\n5,A\n",
        "b.csv": "Symbol,Volume,Close\nB,9,6\n",
        "c.csv": "<html>\n</html>\n",
    }
    lines_df = read_price_folder(spark, write_files(tmp_path, files))
    assert collect_sorted(lines_df, "symbol", "close_price", "volume") == [
        (None, None, None),
        ("A", "5", None),
        ("B", "6", "9"),
    ]


def test_extra_columns_do_not_cause_data_loss(spark, tmp_path):
    extra_columns = "," * 30_000
    files = {
        "A.csv": f"{extra_columns}Symbol,Date,Open,High,Low,Close,Adj Close,Volume\n{extra_columns}A,d,1,2,3,4,{'5' * 200_000},6\n",
        "1/fipi/2024/a.csv": f"No.,{','.join(csv_folders.FLOW_HEADERS)}\n0,{','.join('abcdefghijk')}\n",
    }
    root = write_files(tmp_path, files)
    assert collect_sorted(
        read_price_folder(spark, root), "symbol", "close_price", "volume"
    ) == [("A", "4", "6")]
    assert collect_sorted(read_flow_folders(spark, root), "client_type", "usd") == [
        ("a", "k")
    ]


def test_reads_special_file_names_and_reports_missing_columns(
    spark, warehouse, tmp_path, caplog
):
    names = (".C.csv", "A:B.csv", "_B.csv")
    valid_files = {
        f"{folder}{name}": "Symbol,Date\nA,d\n"
        for name in names
        for folder in ("", "1/lipi/_2024/")
    }
    root = write_files(tmp_path / "in", {**valid_files, "headless.csv": "A,d\n"})
    assert collect_sorted(read_price_folder(spark, root), "file_name") == [
        (name,) for name in names
    ]
    assert collect_sorted(read_flow_folders(spark, root), "file_path") == [
        (f"lipi/_2024/{name}",) for name in names
    ]
    csv_folders.validate_headers(
        warehouse, csv_folders.list_price_files(spark, root), ("Symbol", "Date")
    )
    assert collect_sorted(warehouse.read(csv_folders.HEADER_ERRORS)) == [
        (f"file:{root}/headless.csv", ["Symbol", "Date"])
    ]
    assert "1 files lack columns" in caplog.text


def test_missing_and_empty_folders_return_empty_df_with_schema(spark, tmp_path):
    for folder in (str(tmp_path), str(tmp_path / "missing")):
        for reader, table in (
            (read_flow_folders, "flow_rows"),
            (read_price_folder, "price_rows"),
        ):
            lines_df = reader(spark, folder)
            assert (
                lines_df.dtypes == list(SOURCE_TABLES[table].items())
                and lines_df.collect() == []
            )


def test_list_downloads_includes_empty_and_hidden_files_and_skips_subfolders(
    spark, tmp_path
):
    files = {
        "3/omts2024-01-02 (1).csv": "abc",
        "3/quote2024-01-02.pdf": "",
        "3/.listing": "x",
        "3/old/a.csv": "x",
        "b.csv": "x",
    }
    listing_df = list_downloads(spark, write_files(tmp_path / "down loads", files))
    assert collect_sorted(
        with_content(with_catalog_columns(listing_df)),
        "exchange_id",
        "file_name",
        "size_bytes",
        "feed",
        "file_bytes",
    ) == [
        (3, ".listing", 1, "ignored", b"x"),
        (3, "omts2024-01-02 (1).csv", 3, "off_market", b"abc"),
        (3, "quote2024-01-02.pdf", 0, "report", b""),
    ]


def test_archive_member_line_numbers_are_preserved_across_blocks(spark):
    lines = ["é" * (i % 7) for i in range(1, 60)]
    archive_rows = [
        (1, make_zip_archive({"list": "\r\n".join(lines) + "\r\n"})),
        (2, b"<html>made-up error page</html>"),
    ]
    result_df = read_member_lines(
        make_df(spark, "id int, file_bytes binary", archive_rows),
        "list",
        block_bytes=15,
    )
    assert collect_sorted(result_df) == [
        *((1, "ok", *line) for line in enumerate(lines, start=1)),
        (2, "unreadable", None, None),
    ]


def test_archive_member_is_decompressed_once_and_yields_no_lines_on_bad_checksum(
    monkeypatch,
):
    valid_archive = make_zip_archive({"list": "line\n" * 5000})
    open_calls = []
    original_open = zipfile.ZipFile.open
    checksum = zipfile.crc32(b"line\n" * 5000).to_bytes(4, "little")
    monkeypatch.setattr(
        zipfile.ZipFile,
        "open",
        lambda *args: open_calls.append(args) or original_open(*args),
    )
    assert (
        len(list(archives._iter_member_blocks(valid_archive, "list", 100))) > 100
        and len(open_calls) == 1
    )
    assert list(
        archives._iter_member_blocks(
            valid_archive.replace(checksum, bytes(4)), "list", 100
        )
    ) == [{"status": "unreadable"}]


def test_store_documents_preserves_content_and_records_decode_errors(spark, warehouse):
    document = Document(
        "D:20240102",
        [Page(1, "a\n𝄞"), Page(2, None)],
        [GridRow(2, 1, False, 0, [None, "", "x"]), GridRow(2, 1, False, 1, [])],
    )

    def fake_decode(file_name, content):
        if content != b"sound":
            raise ValueError(f"cannot read {file_name}")
        return document

    files_df = make_df(
        spark,
        "file_id bigint, file_name string, file_bytes binary",
        [(1, "a.pdf", b"sound"), (2, "b.pdf", b"")],
    )
    for _ in range(2):
        with warehouse.load() as load:
            store_documents(load, files_df.coalesce(1), fake_decode)
    meta_df, pages_df, grid_df = (
        warehouse.read(table).drop("file_date")
        for table in (DOC_META, DOC_PAGES, DOC_GRID)
    )
    assert collect_sorted(meta_df) == [
        (1, "D:20240102", None),
        (2, None, "ValueError: cannot read b.pdf"),
    ]
    assert collect_sorted(pages_df) == [(1, *page) for page in document.pages]
    assert collect_sorted(grid_df) == [(1, *row) for row in document.rows]
    assert collect_sorted(summarize_decoding(warehouse.snapshot())) == [
        (1, False, "D:20240102", 2, 3, 2, 3, 1, 1),
        (2, True, None, 0, 0, 0, 0, 0, 0),
    ]


def test_default_decoder_handles_pdf_and_xls(monkeypatch):
    # Stub the optional pdfplumber and xlrd dependencies.
    small_table, large_table = (
        SimpleNamespace(cells=cells, extract=lambda cells=cells: [cells])
        for cells in (["a"], ["b", None])
    )
    page = SimpleNamespace(
        page_number=1,
        extract_text=lambda: "text",
        find_tables=lambda: [small_table, large_table],
    )
    pdf = SimpleNamespace(pages=[page], metadata={"CreationDate": "D:2024"})
    workbook = SimpleNamespace(
        sheets=lambda: [
            SimpleNamespace(nrows=1, row_values=lambda _: ["A", "", 1200.0, 5e-05, 0.0])
        ]
    )
    monkeypatch.setitem(
        sys.modules, "pdfplumber", SimpleNamespace(open=lambda _: nullcontext(pdf))
    )
    monkeypatch.setitem(
        sys.modules,
        "xlrd",
        SimpleNamespace(open_workbook=lambda file_contents: workbook),
    )
    assert decode_by_extension("a.PDF", b"") == (
        "D:2024",
        [(1, "text")],
        [(1, 0, False, 0, ["a"]), (1, 1, True, 0, ["b", None])],
    )
    assert decode_by_extension("a.xls", b"").rows == [
        (1, 0, True, 0, ["A", None, "1200", "0.00005", "0"])
    ]
