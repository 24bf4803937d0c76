"""Read a single member from ZIP archives without extracting to disk.

An archive is supplied as `file_bytes` or by `location`. With `location`, only the central directory and the
requested member are fetched, using ranged reads, so neither the archive nor the member has to fit in memory.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import BinaryIO
from zipfile import ZipFile

from pyspark.sql import DataFrame

from bourselake.sources.binary import flat_map_files
from bourselake.sources.byte_ranges import (
    BLOCK_BYTES,
    BLOCK_COLUMNS,
    explode_block_lines,
    iter_block_records,
    iter_line_blocks,
)
from bourselake.sources.listing import open_ranges

# The checksum is verified last. Members up to this size are buffered until then; larger ones are decompressed twice.
HELD_BYTES = 32 << 20


class UnreachableArchiveError(RuntimeError):
    """A ranged read from storage failed. This does not indicate corruption, so the task fails and is retried."""


class _RemoteArchiveReader(io.BufferedReader):
    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise UnreachableArchiveError(str(error)) from error


def _open_archive(archive: str | bytes | None) -> BinaryIO:
    return (
        _RemoteArchiveReader(open_ranges(archive))
        if isinstance(archive, str)
        else io.BytesIO(archive or b"")
    )


def _extract_member(
    source: BinaryIO, member: str, block_bytes: int, take: Callable[[bytes], object]
) -> dict:
    """Verify the member's checksum and return archive metadata, passing blocks in the first `HELD_BYTES` to `take`."""
    size = 0
    try:
        with ZipFile(source) as archive:
            member_names = sorted(archive.namelist())
            if member not in member_names:
                return {"status": "no_member", "member_names": member_names}
            with archive.open(member) as stream:
                for block in iter_line_blocks(stream, block_bytes):
                    size += len(block)
                    if size <= HELD_BYTES:
                        take(block)
    except (MemoryError, UnreachableArchiveError):
        raise
    except Exception:
        # Each compression method raises a different error on corrupt data, and none of them should fail the job.
        return {"status": "unreadable"}
    return {
        "status": "ok" if size else "empty",
        "member_names": member_names,
        "member_bytes": size,
    }


def _inspect_archive(archive: str | bytes | None, member: str) -> Iterator[dict]:
    with _open_archive(archive) as source:
        yield _extract_member(source, member, BLOCK_BYTES, take=len)


def _iter_member_blocks(
    archive: str | bytes | None, member: str, block_bytes: int
) -> Iterator[dict]:
    """Yield a valid member as line-aligned blocks, or a single record with the error status."""
    with _open_archive(archive) as source:
        buffered_blocks = []
        metadata = _extract_member(source, member, block_bytes, buffered_blocks.append)
        if metadata["status"] != "ok":
            yield {"status": metadata["status"]}
        elif metadata["member_bytes"] <= HELD_BYTES:
            yield from iter_block_records(buffered_blocks)
        else:
            buffered_blocks.clear()
            with ZipFile(source) as verified_archive, verified_archive.open(
                member
            ) as stream:
                yield from iter_block_records(iter_line_blocks(stream, block_bytes))


def _get_input_columns(archives: DataFrame) -> list[str]:
    return ["location" if "location" in archives.columns else "file_bytes"]


def inspect_archives(archives: DataFrame, member: str) -> DataFrame:
    """Return each archive's `status`, its sorted `member_names` and the requested member's size in `member_bytes`.

    The status is `unreadable`, `no_member`, `empty` or `ok`.
    """
    output_columns = {
        "status": "string",
        "member_names": "array<string>",
        "member_bytes": "bigint",
    }
    return flat_map_files(
        archives,
        _get_input_columns(archives),
        lambda archive: _inspect_archive(archive, member),
        output_columns,
    )


def read_member_blocks(
    archives: DataFrame, member: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a UTF-8 member of each archive as line-aligned blocks with `BLOCK_COLUMNS`.

    An archive whose status is not `ok`, including on a checksum mismatch, produces one row with null text.
    """
    return flat_map_files(
        archives,
        _get_input_columns(archives),
        lambda archive: _iter_member_blocks(archive, member, block_bytes),
        BLOCK_COLUMNS,
    )


def read_member_lines(
    archives: DataFrame, member: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Explode the output of `read_member_blocks` into one row per line, with `status`, `line_no` and `line`."""
    return explode_block_lines(read_member_blocks(archives, member, block_bytes))
