"""Named queries on the daily quotation reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans import defaults
from bourselake.plans.landing.feed import load_feed, read_landing
from bourselake.plans.prices.bars import get_latest_bars
from bourselake.plans.reports import analytics, sections, series, tables
from bourselake.sources.tables import read_table, read_tables
from bourselake.storage.warehouse import Warehouse


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sections.extract_section_rows(read_landing(spark, data_dir))


def quotation_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each report's target sections into tables, and return which sections were found and loaded."""
    landing = read_landing(spark, data_dir)
    return tables.get_section_status(
        load_feed(Warehouse.temporary(spark), landing, tables.REPORT_FEED), landing
    )


def report_section_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages of each report that contain the four target section titles, and extract the report date."""
    return sections.find_section_pages(read_landing(spark, data_dir)).selectExpr(
        *tables.SECTION_COLUMNS
    )


def report_macro_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each report's macro view into one row per board with a column per metric."""
    return sections.macro_view(_rows(spark, data_dir)).selectExpr(*tables.MACRO_COLUMNS)


def report_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every metric from each report's macro view, regardless of label, as one row per metric and board."""
    return sections.extract_macro_metrics(_rows(spark, data_dir))


def report_board_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the announced board meetings from each report, with date and time merged into one timestamp."""
    return sections.board_meetings(_rows(spark, data_dir)).selectExpr(
        *tables.MEETING_COLUMNS
    )


def report_meeting_fields(
    spark: SparkSession,
    data_dir: str,
    layout: sections.ReportLayout = sections.LENIENT_LAYOUT,
) -> DataFrame:
    """Extract every column of each report's meetings table, regardless of header, and parse common time formats."""
    return sections.extract_meeting_fields(
        sections.extract_section_rows(read_landing(spark, data_dir), layout), layout
    )


def report_sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sector-wise index table from each report, one row per sector and measure."""
    return sections.sector_index(_rows(spark, data_dir)).selectExpr(
        *tables.SECTOR_COLUMNS
    )


def report_six_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six-month market summary from each report."""
    return sections.six_month_summary(_rows(spark, data_dir)).selectExpr(
        *tables.SIX_MONTH_COLUMNS
    )


def meeting_calendar_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FILE_CUTOFF
) -> DataFrame:
    """Upsert meeting announcements into a deduplicated calendar, in two batches split at `cutoff`."""
    warehouse = Warehouse.temporary(spark)
    stocks = read_table(spark, data_dir, "stocks")
    for batch in defaults.split_by_cutoff(_rows(spark, data_dir), cutoff):
        with warehouse.load() as load:
            series.upsert_meetings(load, sections.board_meetings(batch), stocks)
    return warehouse.read(series.MEETING_CALENDAR).selectExpr(*series.CALENDAR_COLUMNS)


def monthly_summary_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FILE_CUTOFF
) -> DataFrame:
    """Upsert the overlapping six-month tables into one monthly market series, in two batches split at `cutoff`."""
    warehouse = Warehouse.temporary(spark)
    for batch in defaults.split_by_cutoff(_rows(spark, data_dir), cutoff):
        with warehouse.load() as load:
            series.upsert_monthly_summaries(load, sections.six_month_summary(batch))
    return warehouse.read(series.MONTHLY_SUMMARY).selectExpr(*series.MONTHLY_COLUMNS)


def meeting_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a stock's price moved around each of its board meetings."""
    lines, stocks = read_tables(spark, data_dir, "price_rows", "stocks")
    meetings = sections.board_meetings(_rows(spark, data_dir))
    return analytics.compute_price_reaction(
        series.build_meeting_calendar(meetings, stocks), get_latest_bars(lines, stocks)
    )


def sector_index_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily series of sector indices from the reports and join each sector to the industry master."""
    sector_metrics = sections.sector_index(_rows(spark, data_dir))
    return analytics.get_latest_industry_metrics(
        sector_metrics, read_table(spark, data_dir, "industries")
    )
