"""Test ingestion from on-disk download folders: large files, single-date runs and streaming. All data is synthetic."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
import zipfile
from contextlib import ExitStack
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from bourselake.plans.ingest import daily, intake
from bourselake.plans.landing.feed import read_landing
from bourselake.plans.off_market.trades import (
    BROKER_TRADES,
    OFF_MARKET_FEED,
    off_market_trades,
)
from bourselake.plans.quotes.summary import (
    MARKET_SUMMARY_FEED,
    READY_MARKET,
    summary_quotes,
)
from bourselake.plans.reports.sections import SECTION_TITLES
from bourselake.plans.reports.tables import BOARD_MEETINGS, REPORT_FEED
from bourselake.sources import archives, byte_ranges
from bourselake.sources.documents import DOCUMENT_TABLES, Document, GridRow, Page
from bourselake.sources.download_stream import compute_folder_digests
from bourselake.sources.downloads import list_downloads
from bourselake.sources.listing import OPENING_BYTES
from bourselake.streaming import downloads
from tests.builders import (
    make_zip_archive,
    write_source_tables,
    make_landing_file,
    make_off_market_file,
    out_of_reach,
    make_quote_line,
    make_summary_archive,
    collect_sorted,
    write_files,
)


def trade(turnover: int) -> str:
    return (
        f'02-Jan-25,03-Jan-25,(+) 007 (-) 120,A,"CROSS, Café & Co",{turnover},2.50,12'
    )


def meeting_report(_: str, content: bytes) -> Document:
    rows = (["No.", "Subject"], ["1", content.decode()])
    return Document(
        None,
        [Page(2, SECTION_TITLES[5])],
        [GridRow(2, 0, True, *row) for row in enumerate(rows)],
    )


def test_block_reads_match_whole_file_rows_and_sections(
    spark, warehouse, tmp_path, monkeypatch
):
    trades = list(map(trade, range(400)))
    two_section_csv = make_off_market_file(
        trades[:250], [*trades[250:], "CROSS", trade(400)]
    )
    contents = {
        "a.csv": b"CROSS\r\n" + two_section_csv.replace(b"\n", b"\r\n"),
        "no banner.csv": "\n".join(trades).encode(),
        "empty.csv": b"",
        "a.Z": make_summary_archive(
            *(make_quote_line("02JAN2025", f"S{i}", i) for i in range(900))
        ),
    }
    monkeypatch.setattr(
        intake,
        "text_blocks",
        partial(byte_ranges.text_blocks, range_bytes=1000, block_bytes=200),
    )
    with warehouse.load() as load:
        intake.ingest_new_downloads(
            load,
            list_downloads(
                spark, write_files(tmp_path / "in", contents), exchange_id=1
            ),
        )
    blocks_df = intake.read_stored_landing(load).contents
    assert collect_sorted(
        blocks_df.where("feed = 'off_market'"),
        "count(*) > 150",
        "max(length(text)) < 300",
    ) == [(True, True)]
    files = [
        make_landing_file(file_id, *file)
        for file_id, file in enumerate(contents.items())
    ]
    whole_files_df = read_landing(
        spark, write_source_tables(tmp_path / "tables", landing_files=files)
    ).contents
    for parse, expected_count in (
        (off_market_trades, 401 + 396),
        (summary_quotes, 900),
    ):
        actual, expected = (
            collect_sorted(parse(df).drop("file_id", "arrived_at"))
            for df in (blocks_df, whole_files_df)
        )
        assert actual == expected and len(actual) == expected_count
    assert off_market_trades(blocks_df).where("trade_kind = 'cross'").count() == 151


def test_parquet_reader_batch_of_blocks_fits_in_task_memory(spark, tmp_path):
    root = write_files(
        tmp_path / "in", {"a.csv": make_off_market_file(list(map(trade, range(2000))))}
    )
    blocks_df = byte_ranges.text_blocks(list_downloads(spark, root, exchange_id=1))
    ((max_block_bytes,),) = collect_sorted(blocks_df, "max(octet_length(text))")
    assert (
        max_block_bytes
        * int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
        < 20 << 20
    )


def test_archive_over_2gb_loads_without_full_read(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "a.Z", "wb") as file:
        # Create a sparse file so the skipped bytes use no disk space.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("closing11.lis", make_quote_line("02JAN2025", "A", 5))
    with warehouse.load() as load:
        intake.ingest_new_downloads(
            load, list_downloads(spark, str(tmp_path / "in"), exchange_id=1)
        )
    assert collect_sorted(
        summary_quotes(intake.read_stored_landing(load).contents),
        "symbol",
        "close_price",
    ) == [("A", 5)]


def test_fetches_only_zip_directory_and_member_and_raises_on_storage_error(monkeypatch):
    read_sizes = []

    class FailingRemoteFile(io.BytesIO):
        def readinto(self, buffer):
            read_sizes.append(super().readinto(buffer))
            if sum(read_sizes) > 300_000:
                raise OSError("connection reset")
            return read_sizes[-1]

    content = make_zip_archive(
        {"other": random.Random(1).randbytes(3 << 20), "list": "a\nb\n"}
    )
    monkeypatch.setattr(archives, "open_ranges", lambda _: FailingRemoteFile(content))
    assert list(archives._iter_member_blocks("a.Z", "list", 100)) == [
        {"status": "ok", "first_line": 1, "text": "a\nb"}
    ]
    with pytest.raises(archives.UnreachableArchiveError):
        list(archives._iter_member_blocks("a.Z", "other", 100))


def test_large_member_is_read_with_bounded_memory_and_checksum_validation(monkeypatch):
    text = ("x" * 99 + "\n") * 400_000
    valid_archive = make_zip_archive({"list": text})
    checksum = zipfile.crc32(text.encode()).to_bytes(4, "little")
    monkeypatch.setattr(archives, "HELD_BYTES", 1 << 20)
    tracemalloc.start()
    line_count = sum(
        block["text"].count("\n") + 1
        for block in archives._iter_member_blocks(valid_archive, "list", 1 << 14)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert line_count == 400_000 and peak_bytes < len(text) / 10
    assert list(
        archives._iter_member_blocks(
            valid_archive.replace(checksum, bytes(4)), "list", 1 << 14
        )
    ) == [{"status": "unreadable"}]


def test_date_reload_and_redownloaded_report_access_only_their_date_partition(
    spark, warehouse, tmp_path, written_plans
):
    def ingest(contents):
        with warehouse.load() as load:
            intake.ingest_new_downloads(
                load,
                list_downloads(spark, write_files(tmp_path / "in", contents), 1),
                meeting_report,
            )
            daily.ingest_new_files(load, intake.read_stored_landing(load), feeds)

    feeds = [OFF_MARKET_FEED, REPORT_FEED]
    days = ("2025-01-02", "2025-01-03", "")
    ingest(
        {
            name: content
            for day in days
            for name, content in {
                f"quote{day}.pdf": "first",
                f"omts{day}.csv": make_off_market_file([trade(1)]),
            }.items()
        }
    )
    with ExitStack() as stack:
        for table in (
            *DOCUMENT_TABLES,
            intake.TEXT_BLOCKS,
            BOARD_MEETINGS,
            BROKER_TRADES,
        ):
            stack.enter_context(
                out_of_reach(warehouse.read(table), lambda path: days[1] not in path)
            )
        ingest({f"quote{days[1]}.pdf": "corrected"})
        stack.enter_context(
            out_of_reach(
                warehouse.read(intake.LANDING_FILES), lambda path: days[1] not in path
            )
        )
        with warehouse.load() as load:
            daily.reload_date(
                load, intake.read_stored_landing(load), date(2025, 1, 3), feeds
            )
    assert any("dynamicpruning" in plan for plan in written_plans)
    ingest({"quote.pdf": "undated"})
    assert collect_sorted(
        warehouse.read(BOARD_MEETINGS), "day(file_date)", "subject"
    ) == [(None, "undated"), (2, "first"), (3, "corrected")]
    assert warehouse.read(BROKER_TRADES).count() == 3


def test_folder_digest_tracks_its_own_file_names_sizes_and_mtimes(spark, tmp_path):
    def write_and_compute_digests(contents, mtime):
        write_files(tmp_path, contents)
        for name in contents:
            os.utime(tmp_path / name, (mtime, mtime))
        return compute_folder_digests(spark, str(tmp_path))

    before = write_and_compute_digests(
        {f"{folder}/a.csv": "x" for folder in ("1", "2", "3", "007", "notes")}, 2000
    )
    write_and_compute_digests({"1/a.csv": "longer", "2/empty.csv": ""}, 2000)
    after = write_and_compute_digests({"3/a.csv": "x"}, 1000)
    assert list(after) == ["007", "1", "2", "3"] and [
        name for name in after if after[name] == before[name]
    ] == ["007"]
    assert compute_folder_digests(spark, str(tmp_path / "007"), exchange_id=0) == {
        "0": after["007"]
    }


def test_backlog_is_split_into_bounded_batches_on_date_boundaries(
    spark, warehouse, tmp_path
):
    names = [
        "a.csv",
        "a2025-01-01.csv",
        *(f"{name}2025-01-02.csv" for name in "abc"),
        "a2025-01-03.Z",
        "a2025-01-06.Z",
    ]
    listing_df = list_downloads(
        spark, write_files(tmp_path / "in", dict.fromkeys(names, "x")), exchange_id=1
    )
    batches = intake.split_backlog_into_batches(
        warehouse.snapshot(), listing_df, portion_bytes=2 * (OPENING_BYTES + 1)
    )
    assert [
        [name for (name,) in collect_sorted(batch_df, "file_name")]
        for batch_df in batches
    ] == [names[:2], names[2:5], names[5:]]
    assert (
        intake.split_backlog_into_batches(warehouse.snapshot(), listing_df.limit(0))
        == []
    )


def test_failure_mid_backlog_preserves_committed_batches(
    warehouse, tmp_path, monkeypatch
):
    contents = {
        f"omts2025-01-0{day}.csv": make_off_market_file([trade(day)])
        for day in (1, 2, 3)
    }
    run_ingestion = partial(
        downloads.ingest_downloads,
        warehouse,
        write_files(tmp_path / "in", contents),
        exchange_id=0,
    )

    def fail_after_first_batch(load, landing, feeds):
        if load.has(BROKER_TRADES):
            raise ConnectionError("stopped")
        daily.ingest_new_files(load, landing, feeds)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(downloads, "ingest_new_files", fail_after_first_batch)
        run_ingestion(feeds=[OFF_MARKET_FEED], portion_bytes=1)
    assert (
        collect_sorted(warehouse.read(BROKER_TRADES), "turnover") == [(1,)]
        and not warehouse.snapshot().stream_batches
    )
    run_ingestion(feeds=[OFF_MARKET_FEED])
    assert collect_sorted(
        warehouse.read(downloads.INGESTED_FILES), "run_no", "day(file_date)"
    ) == [(1, 1), (2, 2), (2, 3)]
    assert collect_sorted(warehouse.read(BROKER_TRADES), "turnover") == [
        (1,),
        (2,),
        (3,),
    ]
