"""Schemas and I/O for the source tables: raw feed lines and master data, each stored as `NAME.parquet` in one folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.numbers import PRICE_TYPE
from bourselake.operators.columns import (
    conform_to_schema,
    to_ddl,
    no_rows,
    union_by_name,
)
from bourselake.storage.folder import Folder, escape_glob

logger = logging.getLogger(__name__)

# Maximum micro-batch size when processing a backlog, so an interruption loses at most one batch of work.
STREAM_BATCH_BYTES = 256 << 30

FLOW_FIELDS = (
    "client_type",
    "sec_code",
    "sector_name",
    "market_type",
    "buy_volume",
    "buy_value",
    "sell_volume",
    "sell_value",
    "net_volume",
    "net_value",
    "usd",
)
PRICE_FIELDS = (
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
)
STOCK_ATTRIBUTE_COLUMNS = {
    "face_value": PRICE_TYPE,
    "lot_size": "int",
    "registered_date": "date",
    "year_end_date": "date",
    "shares": "bigint",
    "free_float_shares": "bigint",
    "free_float_pct": PRICE_TYPE,
    "shareholders": "int",
}

SOURCE_TABLES = {
    "flow_rows": {
        "file_path": "string",
        "line_no": "int",
        "exchange_id": "bigint",
        "arrived_at": "timestamp_ntz",
        **dict.fromkeys(FLOW_FIELDS, "string"),
    },
    "price_rows": {
        "file_name": "string",
        "line_no": "int",
        "arrived_at": "timestamp_ntz",
        **dict.fromkeys(PRICE_FIELDS, "string"),
    },
    "landing_files": {
        "file_id": "bigint",
        "exchange_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "creation_date_raw": "string",
        "file_bytes": "binary",
    },
    "doc_pages": {"file_id": "bigint", "page_no": "int", "page_text": "string"},
    "doc_grid": {
        "file_id": "bigint",
        "page_no": "int",
        "table_no": "int",
        "is_main": "boolean",
        "row_no": "int",
        "cells": "array<string>",
    },
    "stocks": {
        "stock_id": "bigint",
        "symbol": "string",
        "stock_name": "string",
        "stock_status": "int",
        "added_at": "timestamp_ntz",
        "industry_id": "bigint",
        "facts": f"struct<{to_ddl(STOCK_ATTRIBUTE_COLUMNS)}>",
    },
    "industries": {
        "industry_id": "bigint",
        "industry_code": "int",
        "industry_name": "string",
        "added_at": "timestamp_ntz",
        "exchange_id": "bigint",
    },
    "exchanges": {
        "exchange_id": "bigint",
        "exchange_symbol": "string",
        "exchange_name": "string",
        "exchange_status": "int",
        "added_at": "timestamp_ntz",
        "country_id": "bigint",
    },
    "places": {
        "place_id": "bigint",
        "place_kind": "string",
        "place_name": "string",
        "place_status": "int",
        "added_at": "timestamp_ntz",
        "country_id": "bigint",
    },
    "brokers": {"member_code": "string", "member_name": "string"},
    "flow_lookups": {
        "lookup_id": "bigint",
        "lookup_kind": "string",
        "lookup_key": "string",
        "description": "string",
        "added_date": "date",
    },
    "flow_combos": {
        "combo_id": "bigint",
        "client_type_id": "bigint",
        "market_type_id": "bigint",
        "sector_id": "bigint",
        "added_date": "date",
    },
    "lookup_lists": {
        "list_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "file_text": "string",
    },
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a source table with its declared schema; with `missing_ok`, a missing table is treated as empty."""
    if missing_ok and not Folder(spark, data_dir).exists(f"{name}.parquet"):
        logger.warning("%s has no table %s; it is taken to be empty.", data_dir, name)
        return no_rows(spark, SOURCE_TABLES[name])
    return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read a source table as a stream that processes each Parquet file once, regardless of its age."""
    # By default Spark ignores files a week older than the newest, which can skip copies with preserved timestamps.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(to_ddl(SOURCE_TABLES[name])).options(**options)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a DataFrame as a new source table, filling missing columns with nulls."""
    columns = SOURCE_TABLES[name]
    conformed = conform_to_schema(
        union_by_name(no_rows(df.sparkSession, columns), df), columns
    )
    conformed.write.parquet(f"{data_dir}/{name}.parquet")
