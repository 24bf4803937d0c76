"""CSV reader that returns every data line, either as parsed fields or with an error status.

Files are read in byte ranges, so a large file is split across many tasks. Each task parses the ranges of many small
files in one batch, and only the list of ranges is ever shuffled.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bourselake.operators.columns import to_ddl
from bourselake.sources.byte_ranges import (
    RANGE_BYTES,
    FileSlice,
    split_into_byte_ranges,
)
from bourselake.sources.csv_fields import (
    CsvFields,
    line_feeds,
    find_unbalanced_quote_lines,
    detect_invalid_utf8,
)
from bourselake.sources.listing import open_file

LOADED = "loaded"
STATUSES = (LOADED, "bad_encoding", "unclosed_quote", "extra_fields")

# Maximum size of a multiline record. The limit lets a task find record boundaries without reading from the start.
LONGEST_RECORD = 64 << 10

# Approximate bytes parsed per batch, from one or more ranges, sized so that the arrays stay in the CPU cache.
_BATCH_BYTES = 512 << 10

_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_RECORD_RE = re.compile(rb"%s(?:,%s)*+\r?\n" % (_FIELD_PATTERN, _FIELD_PATTERN))


class _RecordChunk(NamedTuple):
    """Consecutive data records from one file. `inner_breaks` holds the offsets of newlines embedded in a record."""

    header: bytes
    first_line: int
    text: bytes
    inner_breaks: list[int]


class _CrToLfReader(io.RawIOBase):
    """Converts the bare CR line endings that some spreadsheets write to LF, preserving byte offsets."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.readable = stream.readable
        self.seekable = stream.seekable
        self.seek = stream.seek

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.read(len(buffer))
        buffer[: len(data)] = data.replace(b"\r", b"\n")
        return len(data)

    def close(self) -> None:
        self._stream.close()
        super().close()


def _open_with_normalized_newlines(location: str) -> BinaryIO:
    stream = open_file(location)
    sample = stream.readline(LONGEST_RECORD)
    stream.seek(0)
    has_cr_line_endings = b"\r" in sample[:-1] and not sample.endswith(b"\n")
    return io.BufferedReader(_CrToLfReader(stream)) if has_cr_line_endings else stream


def _read_header_line(stream: BinaryIO) -> bytes:
    lines = (line.removeprefix(BOM_UTF8).rstrip(b"\r\n") for line in stream)
    return next(filter(None, lines), b"")


def _parse_header(header: bytes) -> list[str]:
    text = header.decode(errors="replace").encode() + b"\n"
    return [
        (name or "").strip()
        for name in CsvFields.split(text, line_feeds(text)).values.to_pylist()
    ]


def read_header_names(location: str) -> list[str]:
    """Return the trimmed header names from a file's first non-empty line."""
    with _open_with_normalized_newlines(location) as stream:
        return _parse_header(_read_header_line(stream))


def _find_multiline_records(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of well-formed multiline records, each starting on a line with an odd number of quotes."""
    previous_end = 0
    for start in find_unbalanced_quote_lines(text).tolist():
        if record := _VALID_RECORD_RE.match(text, start, start + LONGEST_RECORD):
            if start >= previous_end:
                yield record.span()
            previous_end = record.end()


def _read_chunks(
    multiline: bool, location: str, start: int, end: int, lines_before: int
) -> Iterator[_RecordChunk]:
    """Yield chunks of the records that start within one byte range."""
    # Whether a record extends into this range also depends on the preceding record, so look back twice the margin.
    margin = LONGEST_RECORD if multiline else 0
    with _open_with_normalized_newlines(location) as stream:
        header = _read_header_line(stream)
        data_start = stream.tell()
        base_offset, text = FileSlice.read(stream, start - 2 * margin, end + margin)
    file_slice = FileSlice(base_offset, text if text.endswith(b"\n") else text + b"\n")
    spans = [
        span
        for span in (_find_multiline_records(file_slice.text) if multiline else ())
        if base_offset + span[0] >= data_start
    ]
    embedded_newlines = [
        pos
        for begin, stop in spans
        for pos in (begin + line_feeds(file_slice.text[begin : stop - 1])).tolist()
    ]

    def find_record_start(offset: int) -> int:
        pos = file_slice.line_start(offset)
        return next((stop for begin, stop in spans if begin < pos < stop), pos)

    boundaries = list(
        map(find_record_start, [*range(max(start, data_start), end, _BATCH_BYTES), end])
    )
    line_no = lines_before + file_slice.line_feeds(start, boundaries[0]) + 1
    for lower, upper in pairwise(boundaries):
        yield _RecordChunk(
            header,
            line_no,
            file_slice.text[lower:upper],
            [pos - lower for pos in embedded_newlines if lower <= pos < upper],
        )
        line_no += file_slice.text.count(b"\n", lower, upper)


def _batch_chunks(
    chunks_by_range: Iterable[Iterable[_RecordChunk]],
) -> Iterator[tuple[list[int], list[_RecordChunk]]]:
    """Group the chunks of consecutive ranges into non-empty batches, along with each chunk's range index."""
    range_indices, batch, size = [], [], 0
    for range_index, chunks in enumerate(chunks_by_range):
        for chunk in chunks:
            range_indices.append(range_index)
            batch.append(chunk)
            size += len(chunk.text)
            if 2 * size >= _BATCH_BYTES:
                yield range_indices, batch
                range_indices, batch, size = [], [], 0
    if size:
        yield range_indices, batch


def _parse_chunks(
    files: pa.RecordBatch,
    pieces: Sequence[_RecordChunk],
    header_mapping: Mapping[str, str],
) -> pa.RecordBatch:
    """Parse a batch of chunks and return each record with the columns of its chunk's row in `files`."""
    text = b"".join(chunk.text for chunk in pieces)
    chunk_offsets = np.cumsum([0, *(len(chunk.text) for chunk in pieces)])
    newlines = line_feeds(text)
    embedded_newlines = [
        offset + pos
        for offset, chunk in zip(chunk_offsets, pieces)
        for pos in chunk.inner_breaks
    ]
    last_lines = np.delete(
        np.arange(len(newlines)), np.searchsorted(newlines, embedded_newlines)
    )
    record_ends = newlines[last_lines]
    boundaries = np.append(0, record_ends + 1).astype(np.int32)
    chunk_indices = np.repeat(
        np.arange(len(pieces)), np.diff(np.searchsorted(record_ends, chunk_offsets))
    )
    line_no_offsets = [chunk.first_line for chunk in pieces] - np.searchsorted(
        newlines, chunk_offsets[:-1]
    )

    parsed_headers = {
        header: _parse_header(header) for header in {chunk.header for chunk in pieces}
    }
    headers = [parsed_headers[chunk.header] for chunk in pieces]
    fields = CsvFields.split(text, record_ends)
    has_extra_fields = fields.counts > np.array(list(map(len, headers)))[chunk_indices]
    error_codes = np.select(
        [detect_invalid_utf8(text, record_ends), fields.unclosed, has_extra_fields],
        [1, 2, 3],
    )

    def extract_column(header_name: str) -> pa.Array:
        field_indices = np.array(
            [
                header.index(header_name) if header_name in header else -1
                for header in headers
            ]
        )
        return fields.column(np.where(error_codes, -1, field_indices[chunk_indices]))

    malformed_indices = np.flatnonzero(error_codes)
    raw_lines = pa.array(
        [
            text[boundaries[i] : record_ends[i]].removesuffix(b"\r")
            for i in malformed_indices
        ],
        pa.binary(),
    )
    records = pa.record_batch(
        {
            **dict(zip(files.schema.names, files.take(chunk_indices).columns)),
            "line_no": pa.array(
                np.append(0, last_lines[:-1] + 1) + line_no_offsets[chunk_indices],
                pa.int32(),
            ),
            "status": pa.array(STATUSES).take(error_codes),
            "raw_line": raw_lines.take(
                pa.array(np.cumsum(error_codes > 0) - 1, mask=error_codes == 0)
            ),
            **{
                name: extract_column(header_name)
                for name, header_name in header_mapping.items()
            },
        }
    )
    is_blank = np.diff(boundaries) == 1 + (
        np.frombuffer(text, np.uint8)[record_ends - 1] == ord("\r")
    )
    return records.filter(~is_blank) if is_blank.any() else records


def read_csv_records(
    files: DataFrame,
    header_mapping: Mapping[str, str],
    multiline: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Expand a file listing into one row per line after each file's header, dropping `location` and `size_bytes`.

    `header_mapping` maps each output column to its header name, which is resolved per file. A column is null if its
    field is empty or missing from the header or the line. `line_no` is 1-based and counts all lines, but empty lines
    produce no row. `status` is the first match among `bad_encoding` (not UTF-8), `unclosed_quote`, `extra_fields`
    (more fields than the header) and `loaded`. A malformed line has null fields and keeps its bytes in `raw_line`.

    With `multiline`, a quoted field may contain line breaks if its record is strictly well formed and no longer than
    `LONGEST_RECORD`. Any other unclosed quote invalidates only its own line. `range_bytes` does not affect the result.
    """
    ranges = split_into_byte_ranges(files, _open_with_normalized_newlines, range_bytes)
    record_columns = {
        "line_no": "int",
        "status": "string",
        "raw_line": "binary",
        **dict.fromkeys(header_mapping, "string"),
    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_indices, chunks in _batch_chunks(
                _read_chunks(multiline, **byte_range)
                for byte_range in batch["byte_range"].to_pylist()
            ):
                yield _parse_chunks(
                    batch.drop_columns("byte_range").take(range_indices),
                    chunks,
                    header_mapping,
                )

    return ranges.mapInArrow(
        read_partition,
        StructType(
            [
                *ranges.drop("byte_range").schema,
                *StructType.fromDDL(to_ddl(record_columns)),
            ]
        ),
    )
