"""Named queries on the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.landing import delivery
from bourselake.plans.landing.catalog import (
    CATALOG_COLUMNS,
    find_duplicate_files,
    group_by_extension,
    read_catalog,
)


def landing_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with their extension, feed name, date and the reader that each is routed to."""
    return read_catalog(spark, data_dir).selectExpr(*CATALOG_COLUMNS)


def files_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files in each download directory by extension."""
    return group_by_extension(read_catalog(spark, data_dir))


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files, whose rows a load would double-count."""
    return find_duplicate_files(read_catalog(spark, data_dir))


def feed_manifest(
    spark: SparkSession, data_dir: str, base_url: str = delivery.DEFAULT_BASE_URL
) -> DataFrame:
    """List the five files expected from each exchange on each business day, with their download URLs."""
    return delivery.build_manifest(
        delivery.get_expected_days(read_catalog(spark, data_dir)), base_url
    )


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business days that still need downloading because no file has landed for them."""
    files = read_catalog(spark, data_dir)
    return delivery.find_pending_days(delivery.get_expected_days(files), files)


def feed_delivery_summary(
    spark: SparkSession, data_dir: str, base_url: str = delivery.DEFAULT_BASE_URL
) -> DataFrame:
    """Count and list each day's delivered, missing and late files."""
    files = read_catalog(spark, data_dir)
    return delivery.summarize_delivery(
        delivery.build_manifest(delivery.get_expected_days(files), base_url), files
    )
