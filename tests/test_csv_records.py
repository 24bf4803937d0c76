"""Tests for the byte-range CSV and text readers against Python's `csv` module. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.sources import byte_ranges, csv_folders, csv_records
from bourselake.sources.byte_ranges import explode_block_lines, text_blocks
from bourselake.sources.csv_folders import (
    MALFORMED_LINES,
    MALFORMED_FILES,
    PRICE_CSV,
    list_price_files,
    ingest_csv_lines,
)
from tests.builders import collect_sorted, write_files

HEADERS = {"first": "a", "second": "b", "third": "c"}
CSV_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            b'"',
            b'"',
            b",",
            b",",
            b"\n",
            b"\r\n",
            b"x",
            b" ",
            "é".encode(),
            b"\xff",
            b"\xc3",
        ]
    )
)
QUOTED_FRAGMENTS = st.lists(
    st.sampled_from([b'"x",', b'"x,y"\n', b'""\n', b'",",', b'"\n",', b'"x\n'])
)


def make_byte_ranges(content: bytes, range_bytes: int) -> list[dict]:
    return [
        {
            "location": "",
            "start": offset,
            "end": min(offset + range_bytes, len(content)),
            "lines_before": content.count(b"\n", 0, offset),
        }
        for offset in range(0, max(len(content), 1), range_bytes)
    ]


def read_in_ranges(
    content: bytes, range_bytes: int, multiline: bool = False, longest: int = 1000
) -> list[tuple]:
    """Run the executor-side read and parse steps on one file, without Spark."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(csv_records, "open_file", lambda _: io.BytesIO(content))
        monkeypatch.setattr(csv_records, "LONGEST_RECORD", longest)
        monkeypatch.setattr(csv_records, "_BATCH_BYTES", 20)
        ranges = make_byte_ranges(
            csv_records._open_with_normalized_newlines("").read(), range_bytes
        )
        batches = list(
            csv_records._batch_chunks(
                csv_records._read_chunks(multiline, **byte_range)
                for byte_range in ranges
            )
        )
    files = pa.record_batch({"file": [0] * len(ranges)})
    record_batches = (
        csv_records._parse_chunks(files.take(row_indices), chunks, HEADERS)
        for row_indices, chunks in batches
    )
    return [
        tuple(row.values())[1:] for batch in record_batches for row in batch.to_pylist()
    ]


def parse_reference_line(line_no: int, line: bytes) -> tuple:
    """Parse one line with the `csv` module; a quote is unclosed if the record consumes the appended sentinel line."""
    try:
        fields, *remaining_rows = csv.reader([line.decode(), "later"])
    except UnicodeDecodeError:
        return line_no, "bad_encoding", line, None, None, None
    if not remaining_rows or len(fields) > 3:
        return (
            line_no,
            "extra_fields" if remaining_rows else "unclosed_quote",
            line,
            None,
            None,
            None,
        )
    return line_no, "loaded", None, *(field or None for field in [*fields, "", ""][:3])


@settings(deadline=None, max_examples=500)
@given(CSV_FRAGMENTS | QUOTED_FRAGMENTS, st.integers(1, 40))
def test_lines_are_parsed_independently_for_any_range_size(fragments, range_bytes):
    content = b"a,b,c\n" + b"".join(fragments)
    lines = list(enumerate(re.split(b"\r?\n", content), start=1))[1:]
    assert read_in_ranges(content, range_bytes) == [
        parse_reference_line(*line) for line in lines if line[1]
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.text('x,"\n\r', max_size=5)] * 3), max_size=8),
    st.integers(1, 40),
)
def test_multiline_records_round_trip_across_range_boundaries(records, range_bytes):
    records, buffer = [
        tuple(f"<{field}>" for field in record) for record in records
    ], io.StringIO()
    csv.writer(buffer).writerows(["abc", *records])
    assert [
        row[3:]
        for row in read_in_ranges(
            buffer.getvalue().encode(), range_bytes, multiline=True
        )
    ] == records


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([b'"', b'"\n', b'\n"', b",", b"\n", b"x"]), max_size=60),
    st.integers(1, 12),
)
def test_multiline_parsing_is_independent_of_range_size(fragments, range_bytes):
    content = b"a,b,c\n" + b"".join(fragments)
    assert read_in_ranges(content, range_bytes, True, longest=7) == read_in_ranges(
        content, 1000, True, longest=7
    )


def test_unclosed_quote_rejects_only_its_own_line_in_multiline_mode():
    content = b'\xef\xbb\xbf\n"c",a\n1,"open\n2,b\n\n3,"open\n4,"two\r\nlines"\n5,e'
    assert [row[:4] for row in read_in_ranges(content, 9, multiline=True)] == [
        (3, "unclosed_quote", b'1,"open', None),
        (4, "loaded", None, "b"),
        (6, "unclosed_quote", b'3,"open', None),
        (7, "loaded", None, "two\r\nlines"),
        (9, "loaded", None, "e"),
    ]


def test_supports_carriage_return_line_endings():
    content = b'a,b,c\n1,"open\n\n2,3\n'
    assert (
        read_in_ranges(content.replace(b"\n", b"\r"), 4)
        == read_in_ranges(content, 100)
        != []
    )


@settings(deadline=None, max_examples=300)
@given(CSV_FRAGMENTS, st.integers(1, 30), st.integers(1, 9))
def test_text_blocks_contain_each_line_once_with_correct_line_number(
    fragments, range_bytes, block_bytes
):
    content = b"".join(fragments)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(byte_ranges, "open_file", lambda _: io.BytesIO(content))
        blocks = [
            block
            for byte_range in make_byte_ranges(content, range_bytes)
            for block in byte_ranges._read_range_blocks(block_bytes, **byte_range)
        ]
    actual = [
        line
        for block in blocks
        for line in enumerate(re.split("\r?\n", block["text"]), block["first_line"])
    ]
    assert actual == list(
        enumerate(content.decode(errors="replace").splitlines(), start=1)
    )


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(
    spark, tmp_path
):
    line_numbers = range(2, 5000)
    lines = [
        (
            f'{line_no},"open'
            if line_no % 700 == 0
            else f'{line_no},"{"é," * (line_no % 9)}"'
        )
        for line_no in line_numbers
    ]
    files_df = list_price_files(
        spark,
        write_files(
            tmp_path, {"_a:b.csv": "\n".join(["a,b", *lines]), "empty.csv": ""}
        ),
    )
    records_df = csv_records.read_csv_records(files_df, HEADERS, range_bytes=4000)
    actual = collect_sorted(
        records_df, "line_no", "status", "int(first)", "spark_partition_id()"
    )
    assert [row[:3] for row in actual] == [
        (
            (line_no, "unclosed_quote", None)
            if line_no % 700 == 0
            else (line_no, "loaded", line_no)
        )
        for line_no in line_numbers
    ]
    assert (
        len({row[3] for row in actual}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )
    block_lines_df = explode_block_lines(
        text_blocks(files_df, range_bytes=4000, block_bytes=300)
    )
    assert collect_sorted(block_lines_df, "line_no", "line") == list(
        enumerate(["a,b", *lines], start=1)
    )


def test_malformed_lines_are_quarantined_until_source_file_is_fixed(
    spark, warehouse, tmp_path, caplog
):
    header = ",".join(csv_folders.PRICE_HEADERS).encode()
    contents = {
        "A.csv": header + b'\nA,"1\nA,2\nA,\xff\nA,4,,,,,,x\r\nA',
        "B.csv": header + b"\nB,1\n",
    }
    folder = write_files(tmp_path / "in", contents)
    assert collect_sorted(
        ingest_csv_lines(warehouse, PRICE_CSV, list_price_files(spark, folder)),
        "symbol",
        "line_no",
    ) == [("A", 3), ("A", 6), ("B", 2)]
    assert collect_sorted(
        warehouse.read(MALFORMED_LINES).where("source_file = 'A.csv'"),
        "line_no",
        "reason",
        "raw_line",
    ) == [
        (2, "unclosed_quote", b'A,"1'),
        (4, "bad_encoding", b"A,\xff"),
        (5, "extra_fields", b"A,4,,,,,,x"),
    ]
    assert collect_sorted(warehouse.read(MALFORMED_FILES)) == [("price", "A.csv", 2, 3)]
    assert "1 files have broken" in caplog.text
    assert csv_folders.read_price_folder(spark, folder).count() == 6

    write_files(tmp_path / "in", {"A.csv": header + b"\nA,1\n"})
    assert (
        ingest_csv_lines(warehouse, PRICE_CSV, list_price_files(spark, folder)).count()
        == 2
    )
    assert (
        collect_sorted(warehouse.read(MALFORMED_LINES))
        == collect_sorted(warehouse.read(MALFORMED_FILES))
        == []
    )
