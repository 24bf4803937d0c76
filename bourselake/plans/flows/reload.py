"""Maintain a flow table that holds only the rows from each day's latest file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.numbers import TOTAL
from bourselake.functions.sql import exprs
from bourselake.operators.joins import look_up
from bourselake.plans.flows.cleaning import (
    FLOW_DATE_PARTITIONING,
    CLEAN_COLUMNS,
    FILE_KEY,
    clean_flows,
    with_flow_date,
)
from bourselake.storage.warehouse import Snapshot, Table, Warehouse

DAY_KEY = ("exchange_id", "kind", "flow_date")

FLOW_FILES = Table(
    "flow_files",
    {
        "exchange_id": "bigint",
        "file_path": "string",
        "kind": "string",
        "flow_date": "date",
        "arrived_at": "timestamp_ntz",
    },
    key=FILE_KEY,
)
CURRENT_FLOWS = Table("current_flows", CLEAN_COLUMNS, **FLOW_DATE_PARTITIONING)


def _get_latest_arrivals(files: DataFrame) -> DataFrame:
    return files.groupBy("file_path", *DAY_KEY).agg(
        *exprs("max(arrived_at) AS arrived_at")
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    return files.groupBy(*DAY_KEY).agg(
        *exprs(
            "max(struct(arrived_at, file_path)).file_path AS file_path",
            "count(*) AS file_count",
        )
    )


def list_dated_files(lines: DataFrame) -> DataFrame:
    """List files with valid paths, including no-data days; `arrived_at` is the latest arrival of a file's lines."""
    files = lines.groupBy(*FILE_KEY).agg(*exprs("max(arrived_at) AS arrived_at"))
    return with_flow_date(files).where("flow_date IS NOT NULL")


def reload_days(warehouse: Warehouse, lines: DataFrame, files: DataFrame) -> None:
    """Merge any subset of `list_dated_files(lines)`; each file overwrites its day unless a later file is known."""
    with warehouse.load() as load:
        load.merge(FLOW_FILES, files, _get_latest_arrivals)
        files_to_load = _get_latest_files(load.read(FLOW_FILES)).join(
            load.offered(FLOW_FILES), list(FILE_KEY), "left_semi"
        )
        load.delete(CURRENT_FLOWS, files_to_load.select(*DAY_KEY))
        lines_to_load = look_up(
            lines,
            files_to_load.select(*FILE_KEY),
            FILE_KEY,
            "left_semi",
            spread_by="line_no",
        )
        load.append(CURRENT_FLOWS, clean_flows(lines_to_load))


def summarize_days(snapshot: Snapshot) -> DataFrame:
    """Return the latest file, file count, row count and net flows for each stored day."""
    daily_totals = (
        snapshot.read(CURRENT_FLOWS)
        .groupBy(*DAY_KEY)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "sum(net_value) AS net_value",
                "sum(usd) AS usd",
            )
        )
    )
    return (
        _get_latest_files(snapshot.read(FLOW_FILES))
        .join(daily_totals, list(DAY_KEY), "left")
        .selectExpr(
            *DAY_KEY,
            "file_path",
            "file_count",
            "coalesce(row_count, 0) AS row_count",
            f"CAST(coalesce(net_value, 0) AS {TOTAL}) AS net_value",
            f"CAST(coalesce(usd, 0) AS {TOTAL}) AS usd",
        )
    )
