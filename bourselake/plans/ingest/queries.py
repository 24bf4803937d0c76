"""Named queries that run the daily ingest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans import defaults
from bourselake.plans.ingest import daily, facts, redownloads
from bourselake.plans.landing.feed import FILE_COLUMNS, read_landing
from bourselake.sources.tables import read_tables
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Warehouse


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed files into the ten daily tables, and count files, rejects and rows per day and table."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        daily.ingest_new_files(load, read_landing(spark, data_dir))
    return daily.summarize_ingest(warehouse.snapshot())


def daily_run_for_date(
    spark: SparkSession, data_dir: str, target: date = defaults.TARGET_DATE
) -> DataFrame:
    """Load one date's files, as the scheduled run does, and report which exchanges still need a download."""
    warehouse = Warehouse.temporary(spark)
    landing = read_landing(spark, data_dir)
    with warehouse.load() as load:
        daily.reload_date(load, landing, target)
    return daily.get_date_status(warehouse.snapshot(), landing.files, target)


def landing_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that yield no rows, with the rejection reason, so they can be re-downloaded."""
    return daily.preview_rejected_files(read_landing(spark, data_dir)).selectExpr(
        *FILE_COLUMNS, "file_name", "feed", "reason"
    )


def landing_redownload_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file's first download, replace it with any re-downloads, and return final totals per file name."""
    warehouse = Warehouse.temporary(spark)
    landing = redownloads.strip_copy_suffixes(read_landing(spark, data_dir))
    first_ids = materialize(redownloads.get_first_downloads(landing.files))
    for join_type in ("left_semi", "left_anti"):
        with warehouse.load() as load:
            redownloads.merge_downloads(
                load,
                landing._replace(
                    files=landing.files.join(first_ids, "file_id", join_type)
                ),
            )
    return redownloads.summarize_downloads(warehouse.snapshot())


def daily_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join futures quotes, off-market trades, open interest and index weights to stocks; quarantine invalid rows."""
    warehouse = Warehouse.temporary(spark)
    stocks, exchanges = read_tables(spark, data_dir, "stocks", "exchanges")
    with warehouse.load() as load:
        facts.load_daily_facts(load, read_landing(spark, data_dir), stocks, exchanges)
    return facts.read_fact_outcomes(warehouse.snapshot())
