"""Catalog landed files using metadata parsed from their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.dates import ISO_DATE, NAMED_MONTH_DATE, extract_date
from bourselake.functions.sql import exprs, literal
from bourselake.functions.text import lowercase, matches
from bourselake.operators.columns import with_parsed
from bourselake.operators.ranking import find_duplicates_with_original
from bourselake.sources.tables import read_table

# File name regex for each feed; the first match takes precedence.
FEED_PATTERNS = {
    "market_summary": r".+\.(?i:z)",
    "off_market": r".+\.(?i:csv)",
    "report": r".+\.(?i:pdf)",
    "open_interest": r"fut_opn_int.*\.(?i:xls)",
    "index_weights": r".+\.(?i:xls)",
}
IGNORED_FEED = "ignored"
NAME_COLUMNS = ("extension", "feed_name", "feed", "file_date")
CATALOG_COLUMNS = ("file_id", "exchange_id", "file_name", "size_bytes", *NAME_COLUMNS)

_EXTENSION_PATTERN = literal(r"(?s)(?<=.)\.[^.]+\z")


def with_catalog_columns(files: DataFrame) -> DataFrame:
    """Add `extension`, `feed_name`, `feed` (which selects the reader) and `file_date`, parsed from the file name."""
    feed_cases = " ".join(
        f"WHEN {matches('file_name', f'(?s){pattern}')} THEN '{feed}'"
        for feed, pattern in FEED_PATTERNS.items()
    )
    return files.selectExpr(
        "*",
        f"{lowercase(f'regexp_extract(file_name, {_EXTENSION_PATTERN}, 0)')} AS extension",
        f"regexp_replace(regexp_replace(file_name, {_EXTENSION_PATTERN}, ''), '[^A-Za-z_]', '') AS feed_name",
        f"CASE {feed_cases} ELSE '{IGNORED_FEED}' END AS feed",
        f"{extract_date('file_name', ISO_DATE, NAMED_MONTH_DATE)} AS file_date",
    )


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table `landing_files` with its catalog columns."""
    return with_catalog_columns(read_table(spark, data_dir, "landing_files"))


def group_by_extension(files: DataFrame) -> DataFrame:
    """Return file count, total size and file names per exchange and extension; each list covers one directory."""
    return files.groupBy("exchange_id", "extension").agg(
        *exprs(
            "count(*) AS file_count",
            "sum(size_bytes) AS total_bytes",
            "sort_array(collect_list(file_name)) AS file_names",
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find catalogued files that are byte-identical to an earlier file from the same exchange.

    Only SHA-256 digests are shuffled, never content. A duplicate is `stale` if its date differs from the original's.
    """
    digests = (
        with_parsed(
            files.where("length(file_bytes) > 0"), digest="sha2(file_bytes, 256)"
        ).select(
            "file_id", "exchange_id", "file_name", "file_date", "arrived_at", "digest"
        )
        # Both sides of the following join reuse this shuffle, so the content is scanned only once.
        .repartition("file_id")
    )
    return (
        find_duplicates_with_original(
            digests,
            ["exchange_id", "digest"],
            ["arrived_at", "file_id", "file_name", "file_date"],
        )
        .where("(arrived_at, file_id) > (original.arrived_at, original.file_id)")
        .selectExpr(
            "file_id",
            "exchange_id",
            "file_name",
            "original.file_id AS original_file_id",
            "original.file_name AS original_file_name",
            "coalesce(file_date != original.file_date, false) AS stale",
        )
    )
