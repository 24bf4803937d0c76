"""Read text files of any size in parallel byte ranges, preserving line numbers.

A line belongs to the range in which it starts. A first pass counts the line feeds in each range, and a prefix sum
over a file's ranges gives the number of preceding lines. A file that fits in one range is read only once.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.sql import PRECEDING_FRAME, over
from bourselake.functions.text import split_lines
from bourselake.operators.columns import union_by_name
from bourselake.sources.binary import flat_map_files
from bourselake.sources.listing import open_file, estimate_task_count

RANGE_BYTES = 2 << 20

# Approximate size of a stored text block. Spark's Parquet reader loads 4,096 blocks at a time into a buffer that
# grows by doubling, so it can use up to three times their size in task heap memory.
BLOCK_BYTES = 4 << 10
BLOCK_COLUMNS = {"status": "string", "first_line": "int", "text": "string"}


class FileSlice(NamedTuple):
    """A slice of a file's bytes, starting at offset `origin`."""

    origin: int
    text: bytes

    @classmethod
    def read(cls, stream: BinaryIO, start: int, end: int) -> FileSlice:
        """Read a byte range, plus the preceding byte and the rest of the last line that starts in the range."""
        origin = stream.seek(max(start - 1, 0))
        text = stream.read(end - origin)
        if not text.endswith(b"\n") and (start <= 0 or b"\n" in text):
            text += stream.readline()
        return cls(origin, text)

    def line_start(self, offset: int) -> int:
        """Return the index in `text` of the first line that starts at or after the given file offset."""
        return offset and (
            self.text.find(b"\n", offset - 1 - self.origin) + 1 or len(self.text)
        )

    def line_feeds(self, offset: int, place: int) -> int:
        """Count the line feeds from the given file offset up to index `place` in `text`."""
        return self.text.count(b"\n", offset - self.origin, place)


def split_into_byte_ranges(
    files: DataFrame, opener: Callable[[str], BinaryIO], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split listed files into byte ranges and repartition them evenly, with a task count based on total size.

    `location` and `size_bytes` are replaced with `byte_range`, a struct of `location`, `start`, `end` and
    `lines_before`. An empty file has one range. The prefix sum window holds only one small row per range.
    """

    def count_line_feeds(span: dict) -> Iterator[dict]:
        with opener(span["location"]) as stream:
            stream.seek(span["start"])
            yield {"line_feeds": stream.read(span["end"] - span["start"]).count(b"\n")}

    n_tasks = estimate_task_count(files)
    passthrough_columns = files.drop("location", "size_bytes").columns
    ranges = files.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {range_bytes})) AS start",
    )
    ranges = ranges.selectExpr("*", f"least(start + {range_bytes}, size_bytes) AS end")
    non_final_ranges = ranges.where("end < size_bytes").selectExpr(
        "*", "struct(location, start, end) AS span"
    )
    line_counts = flat_map_files(
        non_final_ranges.repartition(n_tasks),
        ["span"],
        count_line_feeds,
        {"line_feeds": "bigint"},
    )
    lines_before = f"coalesce(sum(line_feeds) {over(['location'], 'start', PRECEDING_FRAME)}, 0) AS lines_before"
    return (
        union_by_name(line_counts, ranges.where("end = size_bytes"))
        .selectExpr(
            *passthrough_columns,
            f"struct(location, start, end, {lines_before}) AS byte_range",
        )
        .repartition(n_tasks)
    )


def iter_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield line-aligned blocks from a stream until EOF."""
    while block := stream.read(block_bytes) + stream.readline():
        yield block


def iter_block_records(blocks: Iterable[bytes], first_line: int = 1) -> Iterator[dict]:
    """Decode consecutive line-aligned UTF-8 blocks into records with `BLOCK_COLUMNS`."""
    for block in blocks:
        lines = block[:-2] if block.endswith(b"\r\n") else block.removesuffix(b"\n")
        yield {
            "status": "ok",
            "first_line": first_line,
            "text": lines.decode(errors="replace"),
        }
        first_line += block.count(b"\n")


def _read_range_blocks(
    block_bytes: int, location: str, start: int, end: int, lines_before: int
) -> Iterator[dict]:
    with open_file(location) as stream:
        file_slice = FileSlice.read(stream, start, end)
    start_index = file_slice.line_start(start)
    end_index = file_slice.line_start(end)
    blocks = iter_line_blocks(
        io.BytesIO(file_slice.text[start_index:end_index]), block_bytes
    )
    return iter_block_records(
        blocks, lines_before + file_slice.line_feeds(start, start_index) + 1
    )


def text_blocks(
    files: DataFrame, range_bytes: int = RANGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each listed text file as line-aligned blocks with `BLOCK_COLUMNS`; an empty file produces no rows."""
    ranges = split_into_byte_ranges(files, open_file, range_bytes)
    return flat_map_files(
        ranges,
        ["byte_range"],
        lambda byte_range: _read_range_blocks(block_bytes, **byte_range),
        BLOCK_COLUMNS,
    )


def has_text_blocks(contents: DataFrame) -> bool:
    """Return whether each row holds a text block rather than a whole file's `file_bytes`."""
    return "first_line" in contents.columns


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode `first_line` and `text` into rows of `line_no` and `line`. A block with null text keeps one row."""
    passthrough_columns = blocks.drop("first_line", "text").columns
    lines = blocks.selectExpr(
        *passthrough_columns,
        "first_line",
        f"posexplode_outer({split_lines('text')}) AS (position, line)",
    )
    return lines.selectExpr(
        *passthrough_columns, "first_line + position AS line_no", "line"
    )
