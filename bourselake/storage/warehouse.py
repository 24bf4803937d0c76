"""Parquet tables with atomic loads.

A load only writes new partition folders under `data/`. It commits by publishing a small manifest in `versions/`
that lists every table's folders, and readers use the latest manifest. Existing folders are never modified or
deleted, so a failed load leaves the previous version intact and a running query keeps a consistent snapshot.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.sql import comma_join, literal
from bourselake.operators.columns import (
    conform_to_schema,
    to_ddl,
    no_rows,
    union_by_name,
)
from bourselake.operators.shuffles import repartition_by_keys
from bourselake.session import run_concurrently
from bourselake.storage.folder import Folder, escape_glob
from bourselake.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# Date formats for daily and monthly partition folders.
BY_DAY, BY_MONTH = "yyyy-MM-dd", "yyyy-MM"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate number of partition folders rewritten per task.
_FOLDERS_PER_TASK = 32

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Predicate on partition values, which are passed as strings in `partition_by` order.
PartitionFilter = Callable[..., bool]

_KeyFilter = tuple[list[set[str]], str | None]


@dataclass(frozen=True)
class Table:
    """The name, schema and layout of a warehouse table.

    `key` identifies a row in upserts and merges, and must determine its partition. `partition_by` defines the folders
    that queries prune and updates overwrite. `cluster_by` lists the columns to rebalance on for even file sizes.
    """

    name: str
    columns: Mapping[str, str] = field(compare=False)
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self):
        if {"load", "table_name"} & set(self.columns):
            raise ValueError(
                f"The names load and table_name are those of folders, so {self.name} cannot use them."
            )


class ConcurrentLoadError(RuntimeError):
    """A concurrent load modified a table that this load used. Nothing was committed, so retry the load."""


class Snapshot:
    """A read-only view of the warehouse tables at one committed version."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self._folder = folder
        manifest_file = folder.last_match("versions/*.json")
        manifest = (
            json.loads(folder.read_text(f"versions/{manifest_file}"))
            if manifest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.stream_batches: dict[str, int] = manifest.get("stream_batches", {})
        self._published: dict[str, list[str]] = manifest.get("tables", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has any data folders."""
        return bool(self._paths(table))

    def read(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a table, optionally filtering its partitions. A table that was never written is empty."""
        return self._rows(
            table,
            [
                path
                for path in self._paths(table)
                if not partition_filter
                or partition_filter(*_parse_partition_values(path))
            ],
        )

    def read_prunable(self, table: Table) -> DataFrame:
        """Read a table including the derived date partition columns that `on_dates` needs for pruning."""
        date_columns = (
            name for name in table.partition_by if table.columns[name] == "date"
        )
        return self.read(
            replace(
                table,
                columns={
                    **table.columns,
                    **{_get_period_column(name): "string" for name in date_columns},
                },
            )
        )

    def partitions(self, table: Table) -> set[tuple[str, ...]]:
        """Return a table's distinct partition values."""
        return set(map(_parse_partition_values, self._paths(table)))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by failed or superseded loads. They are safe to delete while no job is running."""
        referenced = {
            f"data/{path.partition('/')[0]}"
            for paths in self._published.values()
            for path in paths
        }
        return [
            f"{self._folder.path}/{path}"
            for path in self._folder.matches("data/*")
            if path not in referenced
        ]

    def _paths(self, table: Table) -> list[str]:
        return self._published.get(table.name, [])

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        base_path = f"{self._folder.path}/data"
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", base_path
        )
        with _limit_listing_parallelism(self.spark):
            return reader.parquet(
                *(escape_glob(f"{base_path}/{path}") for path in paths)
            )

    def _rows(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return (
            self._scan(table, paths).selectExpr(*table.columns)
            if paths
            else no_rows(self.spark, table.columns)
        )


class Load(Snapshot):
    """A transaction whose changes are committed atomically; `read` includes its uncommitted changes."""

    def __init__(self, spark: SparkSession, folder: Folder, date_format: str):
        super().__init__(spark, folder)
        self._date_folders = date_format
        self._used: dict[str, list[str]] = {}
        self._offered: dict[str, list[str]] = defaultdict(list)
        self._logged: dict[str, list[str]] = defaultdict(list)

    def offered(self, table: Table) -> DataFrame:
        """Read back the incoming rows that this load staged for the table, without recomputing them."""
        return self._rows(table, self._offered[table.name])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._add(table, self._write(table, df))

    def log(self, table: Table, df: DataFrame) -> None:
        """Write to an append-only table without conflicting with concurrent loads; rows appear only after commit."""
        self._logged[table.name].extend(self._write(table, df))

    def append_each(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.append, *entry) for entry in dfs_by_table.items()),
        )

    def distribute(
        self,
        df: DataFrame,
        tables: Sequence[Table],
        observe: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Route each row to the table in its `table_name` column in a single pass. The tables must share a layout.

        `observe` can collect metrics after the last shuffle, where task retries are not double-counted.
        """
        folder = f"load=x{uuid4().hex}"
        partition_exprs = _get_partition_exprs(
            tables[0], tables[0].partition_by, self._date_folders
        )
        writer = observe(
            _apply_write_layout(
                tables[0], _select_table_columns(df, tables), partition_exprs
            )
        ).write
        writer.partitionBy("table_name", *partition_exprs).parquet(
            f"{self._folder.path}/data/{folder}"
        )
        for table in tables:
            self._add(table, self._partitions(table, folder))

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        self._paths(table).clear()

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partition_filter: PartitionFilter | None = None,
    ) -> None:
        """Overwrite a table, or only the matching partitions. `df` may be derived from the table itself."""
        retained_paths = [
            path
            for path in self._paths(table)
            if partition_filter and not partition_filter(*_parse_partition_values(path))
        ]
        self._paths(table)[:] = retained_paths + self._write(table, df)

    def compact(self, table: Table) -> None:
        """Rewrite a table to compact the small files left by incremental loads."""
        self.replace(table, self.read(table))

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows that match a row in `keys` on all of its columns."""
        if self.has(table):
            self._delete(table, keys, _build_key_filter(table, keys))

    def delete_from(self, tables: Sequence[Table], keys: DataFrame) -> None:
        """Delete the same keys from several tables concurrently, building one key filter per partition layout."""
        existing_tables = [table for table in tables if self.has(table)]
        layouts = {table.partition_by: table for table in existing_tables}
        key_filters = {
            layout: _build_key_filter(table, keys) for layout, table in layouts.items()
        }
        deletions = (
            partial(self._delete, table, keys, key_filters[table.partition_by])
            for table in existing_tables
        )
        run_concurrently(self.spark, *deletions)

    def upsert(
        self, table: Table, df: DataFrame, overlap_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Upsert rows by the table's key and return the incoming rows as written.

        If the partitions that may contain matching keys are known, pass `overlap_filter` to skip the key lookup.
        Each of those partitions is then rewritten by a single task, so their size should be bounded.
        """
        paths = self._write(table, df)
        written_df = self._rows(table, paths)
        if overlap_filter is None:
            self.delete(table, _select_keys(table, written_df))
        elif stale_partitions := {
            values
            for values in map(_parse_partition_values, paths)
            if overlap_filter(*values)
        } & self.partitions(table):
            existing_df = self.read(table, lambda *values: values in stale_partitions)
            updates_df = self._rows(
                table,
                [
                    path
                    for path in paths
                    if _parse_partition_values(path) in stale_partitions
                ],
            )
            retained_df = _get_retained_rows(
                table,
                existing_df,
                updates_df,
                len(stale_partitions) // _FOLDERS_PER_TASK,
            )
            self.replace(table, retained_df, lambda *values: values in stale_partitions)
        self._add(table, paths)
        return written_df

    def merge(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge rows into a table; `combine` reduces rows with the table's schema to one per key."""
        paths = self._write(table, combine(df))
        self._offered[table.name].extend(paths)
        if self.has(table):
            incoming_df = self._rows(table, paths)
            keys = _select_keys(table, incoming_df)
            affected_df = self._detach(table, keys, _build_key_filter(table, keys))
            if affected_df is not None:
                paths = self._write(
                    table, combine(affected_df.unionByName(incoming_df))
                )
        self._paths(table).extend(paths)

    def publish(self, stream_batches: Mapping[str, int]) -> None:
        """Commit the changes as a new version, on top of any concurrent commits to other tables."""
        latest = Snapshot(self.spark, self._folder)
        conflicts = [
            name
            for name in self._used
            if latest._published.get(name, []) != self._published.get(name, [])
        ]
        if conflicts:
            raise ConcurrentLoadError(
                f"Another load has changed {comma_join(conflicts)}."
            )
        log_paths = {
            name: latest._published.get(name, []) + paths
            for name, paths in self._logged.items()
        }
        manifest = {
            "version": latest.version + 1,
            "stream_batches": {**latest.stream_batches, **stream_batches},
            "tables": {**latest._published, **self._used, **log_paths},
        }
        try:
            self._folder.publish_text(
                f"versions/{manifest['version']:012d}.json",
                json.dumps(manifest, indent=1),
            )
        except FileExistsError:
            self.publish(stream_batches)
        else:
            changed = sorted(
                name
                for name, paths in self._used.items()
                if paths != self._published.get(name, [])
            )
            logger.info(
                "Published version %d of %s with changes to %s",
                manifest["version"],
                self._folder.path,
                changed,
            )

    def _paths(self, table: Table) -> list[str]:
        """Return this load's working copy of the table's path list, which is mutated in place."""
        return self._used.setdefault(table.name, list(super()._paths(table)))

    def _add(self, table: Table, paths: list[str]) -> None:
        self._paths(table).extend(paths)
        self._offered[table.name].extend(paths)

    def _partitions(self, table: Table, load_dir: str) -> list[str]:
        pattern = f"data/{load_dir}/table_name={table.name}" + "/*=*" * len(
            table.partition_by
        )
        return [path.removeprefix("data/") for path in self._folder.matches(pattern)]

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        load_dir = f"load=x{uuid4().hex}"
        partition_exprs = _get_partition_exprs(
            table, table.partition_by, self._date_folders
        )
        writer = _apply_write_layout(
            table, conform_to_schema(df, table.columns), partition_exprs
        ).write
        writer.partitionBy(*partition_exprs).parquet(
            f"{self._folder.path}/data/{load_dir}/table_name={table.name}"
        )
        return self._partitions(table, load_dir)

    def _delete(self, table: Table, keys: DataFrame, key_filter: _KeyFilter) -> None:
        affected_df = self._detach(table, keys, key_filter)
        if affected_df is not None:
            self._paths(table).extend(
                self._write(table, _join_on_keys(affected_df, keys, "left_anti"))
            )

    def _detach(
        self, table: Table, keys: DataFrame, key_filter: _KeyFilter
    ) -> DataFrame | None:
        """Remove folders containing any of the keys from the table's path list and return all their rows.

        If `keys` includes the table's partition columns, other partitions are pruned before file listing.
        """
        partitions, key_range = key_filter
        candidate_paths = [
            path
            for path in self._paths(table)
            if all(names & set(path.split("/")) for names in partitions)
        ]
        if key_range is None or not candidate_paths:
            return None
        key_files_df = (
            self._scan(table, candidate_paths)
            .where(key_range)
            .selectExpr(*keys.columns, "_metadata.file_path AS _file")
        )
        matched_paths_df = (
            _join_on_keys(key_files_df, keys, "left_semi")
            .selectExpr("regexp_extract(_file, '.*/(load=.*)/')")
            .distinct()
        )
        affected_paths = {folder for (folder,) in matched_paths_df.collect()}
        self._paths(table)[:] = [
            path for path in self._paths(table) if path not in affected_paths
        ]
        return self._rows(table, sorted(affected_paths)) if affected_paths else None


class Warehouse:
    """A folder of tables, each written by one load at a time.

    Date partitions are daily by default, so reloading one date leaves the others untouched. For low daily volumes,
    `date_format=BY_MONTH` writes far fewer files, but a reload rewrites the whole month. The two can be mixed.
    """

    def __init__(self, spark: SparkSession, path: str, date_format: str = BY_DAY):
        self.spark = spark
        self._date_folders = date_format
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder that is deleted when the application exits.

        It uses monthly partitions because it is never reloaded one day at a time.
        """
        return cls(spark, create_scratch_folder(spark, "warehouse"), BY_MONTH)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self._folder)

    def read(self, table: Table) -> DataFrame:
        """Return a table's current rows; later loads do not change the returned DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self, stream_batches: Mapping[str, int] | None = None) -> Iterator[Load]:
        """Start a load and commit it, along with any streaming batch IDs, if the block exits without error."""
        load = Load(self.spark, self._folder, self._date_folders)
        yield load
        load.publish(stream_batches or {})


def on_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Restrict a `read_prunable` DataFrame to the partitions covering `dates`, using dynamic partition pruning.

    `dates` has one column, named after the table's date column. Dates have low cardinality, so they are broadcast.
    A DataFrame without the derived date partition column is returned unchanged.
    """
    (date_column,) = dates.columns
    if _get_period_column(date_column) not in df.columns:
        return df
    period_exprs = comma_join(
        f"coalesce(date_format({date_column}, '{date_format}'), '{_NULL_PARTITION}')"
        for date_format in (BY_DAY, BY_MONTH)
    )
    # Dynamic partition pruning requires a filter on the build side, so add one that is always true.
    periods_df = (
        dates.distinct()
        .selectExpr(f"explode(array({period_exprs})) AS _folder")
        .where("_folder != ''")
    )
    join_condition = F.expr(
        f"coalesce({_get_period_column(date_column)}, '{_NULL_PARTITION}') = _folder"
    )
    return df.join(periods_df.hint("broadcast"), join_condition, "left_semi")


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to two tasks per core instead of one per folder, unless explicitly configured."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_TASKS_SETTING, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS_SETTING)


def _get_period_column(date_column: str) -> str:
    return f"{date_column}_period"


def _parse_partition_values(path: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[2] for segment in path.split("/")[2:])


def _get_partition_exprs(
    table: Table, columns: Sequence[str], date_format: str
) -> dict[str, str]:
    """Map the physical partition column for each of `columns` to the SQL expression for its value."""
    return dict(
        (
            (_get_period_column(name), f"date_format({name}, '{date_format}')")
            if table.columns[name] == "date"
            else (name, name)
        )
        for name in columns
    )


def _apply_write_layout(
    table: Table, df: DataFrame, partition_exprs: Mapping[str, str]
) -> DataFrame:
    clustered_df = df.hint("rebalance", *table.cluster_by) if table.cluster_by else df
    return clustered_df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in partition_exprs.items()
            if expr != name
        ),
    )


def _select_table_columns(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Select the union of the tables' columns, setting a column to null where the row's target table lacks it."""
    select_exprs = []
    for name, data_type in {
        name: dtype for table in tables for name, dtype in table.columns.items()
    }.items():
        table_names = [literal(table.name) for table in tables if name in table.columns]
        expr = (
            f"`{name}`"
            if len(table_names) == len(tables)
            else f"IF(table_name IN ({comma_join(table_names)}), `{name}`, NULL)"
        )
        select_exprs.append(f"CAST({expr} AS {data_type}) AS `{name}`")
    return df.selectExpr("table_name", *select_exprs)


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_columns = keys.columns
    condition = " AND ".join(f"{name} <=> _key_{name}" for name in key_columns)
    return df.join(
        keys.toDF(*(f"_key_{name}" for name in key_columns)), F.expr(condition), how
    )


def _get_retained_rows(
    table: Table, existing_df: DataFrame, updates_df: DataFrame, min_tasks: int
) -> DataFrame:
    """Return existing rows whose key is not in `updates_df`, with each partition in one task and sorted by key.

    An anti join would shuffle the rows by key, causing every task to write a file to every partition folder.
    """
    combined_df = union_by_name(
        existing_df, _select_keys(table, updates_df).selectExpr("*", "true AS _written")
    )
    key_window = f"OVER (PARTITION BY {comma_join(dict.fromkeys((*table.partition_by, *table.key)))})"
    return (
        repartition_by_keys(combined_df, table.partition_by or table.key, min_tasks)
        .selectExpr(*table.columns, f"count(_written) {key_window} AS _replacements")
        .where("_replacements = 0")
    )


def _build_key_filter(table: Table, keys: DataFrame) -> _KeyFilter:
    """Return the keys' folder names per partition column and a min/max predicate (None if `keys` is empty)."""
    partition_columns = [name for name in table.partition_by if name in keys.columns]
    layouts = [
        _get_partition_exprs(table, partition_columns, date_format)
        for date_format in (BY_DAY, BY_MONTH)
    ]
    folder_exprs = (
        " || ".join(
            f"collect_set('{column}=' || coalesce(string({layout[column]}), '{_NULL_PARTITION}'))"
            for layout in layouts
        )
        for column in layouts[0]
    )
    bound_exprs = (
        f"struct(min({name}), max({name}), any({name} IS NULL))"
        for name in keys.columns
    )
    count, *stats = keys.selectExpr("count(*)", *bound_exprs, *folder_exprs).first()
    conditions = []
    for name, (min_value, max_value, has_null) in zip(keys.columns, stats):
        in_range = (
            "false"
            if min_value is None
            else f"{name} >= {literal(min_value)} AND {name} <= {literal(max_value)}"
        )
        conditions.append(f"({in_range} OR {name} IS NULL)" if has_null else in_range)
    return list(map(set, stats[len(conditions) :])), (
        " AND ".join(conditions) if count else None
    )


def _select_keys(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*dict.fromkeys((*table.key, *table.partition_by)))
