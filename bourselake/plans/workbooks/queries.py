"""Named queries on the daily workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.landing.feed import load_feed, read_landing
from bourselake.storage.warehouse import Warehouse
