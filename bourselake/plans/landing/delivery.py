"""Reconcile the files expected from each exchange with those delivered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from bourselake.functions.dates import ISO_DATE, date_format_regex
from bourselake.functions.sql import exprs, comma_join, literal

# Extension by feed name for the five files that an exchange publishes every business day.
DAILY_FILE_EXTENSIONS = {
    "mkt_summary": ".Z",
    "omts": ".csv",
    "fut_opn_int": ".xls",
    "quote": ".pdf",
    "indhist": ".xls",
}
DEFAULT_BASE_URL = "https://feeds.example/{exchange_id}"

DAY_KEY = ("exchange_id", "feed_date")


def get_expected_days(files: DataFrame, until: date | None = None) -> DataFrame:
    """Return every weekday from each exchange's earliest file date through `until` (default: its latest file date)."""
    last_date = literal(until) if until else "max(file_date)"
    return (
        files.groupBy("exchange_id")
        .agg(*exprs("min(file_date) AS first_date", f"{last_date} AS last_date"))
        .where("first_date <= last_date")
        .selectExpr(
            "exchange_id", "explode(sequence(first_date, last_date)) AS feed_date"
        )
        .where("weekday(feed_date) < 5")
    )


def build_manifest(days: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Return the names and URLs of each day's five expected files, substituting `{exchange_id}` in `base_url`."""
    feeds = comma_join(
        f"('{name}', '{extension}')"
        for name, extension in DAILY_FILE_EXTENSIONS.items()
    )
    base_url_expr = (
        f"replace({literal(base_url)}, '{{exchange_id}}', string(exchange_id))"
    )
    return days.selectExpr(
        *DAY_KEY, f"inline(array({feeds})) AS (feed_name, extension)"
    ).selectExpr(
        *DAY_KEY,
        "feed_name",
        "concat(feed_name, string(feed_date), extension) AS file_name",
        f"concat({base_url_expr}, '/', feed_name, '/', string(feed_date), extension) AS url",
    )


def extract_file_name_dates(files: DataFrame) -> DataFrame:
    """Return the distinct yyyy-MM-dd substrings in each exchange's file names as `date_text`."""
    lookahead_regex = literal(f"(?=({date_format_regex(ISO_DATE)}))")
    dates = files.selectExpr(
        "exchange_id",
        f"explode(regexp_extract_all(file_name, {lookahead_regex})) AS date_text",
    )
    return dates.distinct()


def find_pending_days(days: DataFrame, files: DataFrame) -> DataFrame:
    """Return the days that appear in none of the exchange's file names; one file of any type covers a day."""
    days_with_text = days.selectExpr(*DAY_KEY, "string(feed_date) AS date_text")
    return days_with_text.join(
        extract_file_name_dates(files), ["exchange_id", "date_text"], "left_anti"
    ).select(*DAY_KEY)


def summarize_delivery(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Count and list the delivered and missing files for each manifest day, matching on exact file name."""
    arrivals = files.groupBy("exchange_id", "file_name").agg(
        *exprs("max(arrived_at) AS arrived_at")
    )
    return (
        manifest.join(arrivals, ["exchange_id", "file_name"], "left")
        .groupBy(*DAY_KEY)
        .agg(
            *exprs(
                "int(count(arrived_at)) AS delivered_count",
                "int(count_if(arrived_at IS NULL)) AS missing_count",
                "int(count_if(date(arrived_at) > feed_date)) AS late_count",
                "sort_array(collect_list(file_name) FILTER (WHERE arrived_at IS NOT NULL)) AS delivered_files",
                "sort_array(collect_list(url) FILTER (WHERE arrived_at IS NULL)) AS missing_urls",
                "max(arrived_at) AS last_arrival",
            )
        )
    )
