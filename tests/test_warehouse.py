"""Test that warehouse loads are atomic and access only the affected partitions."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from bourselake.functions.sql import exprs
from bourselake.storage.scratch import materialize, create_scratch_folder
from bourselake.storage.warehouse import (
    BY_DAY,
    BY_MONTH,
    ConcurrentLoadError,
    Table,
    Warehouse,
)
from tests.builders import make_df, out_of_reach, collect_sorted

COLUMNS = {"kind": "string", "id": "int", "amount": "bigint"}
AMOUNTS = Table("amounts", COLUMNS, key=("kind", "id"), partition_by=("kind",))
OTHERS = Table("others", {"kind": "string", "note": "string"}, partition_by=("kind",))


def make_amounts_df(spark, *rows):
    return make_df(spark, "kind string, id int, amount bigint", rows).coalesce(1)


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.load() as load:
        load.append(
            AMOUNTS,
            make_amounts_df(spark, ("a", 1, 10), ("a", None, 20), ("b", 1, 30)).select(
                "amount", "id", "kind"
            ),
        )
    return warehouse


def test_unwritten_table_returns_empty_df_with_schema(warehouse):
    df = warehouse.read(AMOUNTS)
    assert df.dtypes == list(COLUMNS.items()) and df.collect() == []


def test_failed_load_preserves_previous_state(spark, filled):
    original_rows = collect_sorted(filled.read(AMOUNTS))
    with pytest.raises((PySparkException, Py4JJavaError)), filled.load() as load:
        load.upsert(AMOUNTS, make_amounts_df(spark, ("a", 1, 11)))
        load.append(
            OTHERS,
            spark.range(1).selectExpr(
                "'a' AS kind", "string(raise_error('lost')) AS note"
            ),
        )
    assert collect_sorted(filled.read(AMOUNTS)) == original_rows
    assert not filled.snapshot().has(OTHERS)
    assert len(filled.snapshot().unused_folders()) >= 2


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    original_df = filled.read(AMOUNTS)
    with filled.load() as load:
        load.upsert(AMOUNTS, make_amounts_df(spark, ("a", None, 21), ("c", 5, 50)))
    assert collect_sorted(filled.read(AMOUNTS)) == [
        ("a", None, 21),
        ("a", 1, 10),
        ("b", 1, 30),
        ("c", 5, 50),
    ]
    (unchanged_file,) = set(original_df.inputFiles()) & set(
        filled.read(AMOUNTS).inputFiles()
    )
    assert "kind=b" in unchanged_file
    assert collect_sorted(original_df) == [("a", None, 20), ("a", 1, 10), ("b", 1, 30)]


def test_upsert_prunes_partitions_and_commits_only_folder_paths(spark, filled):
    with out_of_reach(
        filled.read(AMOUNTS), lambda path: "kind=b" in path
    ), filled.load() as load:
        load.upsert(AMOUNTS, make_amounts_df(spark, ("a", 1, 11), (None, 1, 0)))
        load.upsert(AMOUNTS, make_amounts_df(spark, (None, 1, 1)))
    assert collect_sorted(filled.read(AMOUNTS)) == [
        (None, 1, 1),
        ("a", None, 20),
        ("a", 1, 11),
        ("b", 1, 30),
    ]
    manifests = list(Path(filled.path.removeprefix("file:"), "versions").glob("*.json"))
    assert manifests and not any(
        ".parquet" in manifest.read_text() for manifest in manifests
    )


def test_merge_combines_new_and_existing_rows_and_compaction_preserves_them(
    spark, filled
):
    def sum_amounts(df):
        return df.groupBy(*AMOUNTS.key).agg(*exprs("sum(amount) AS amount"))

    with filled.load() as load:
        load.merge(
            AMOUNTS,
            make_amounts_df(spark, ("b", 1, 1), ("b", 1, 2), ("b", 2, 5)),
            sum_amounts,
        )
        load.merge(AMOUNTS, make_amounts_df(spark, ("a", 1, 7)), sum_amounts)
        load.compact(AMOUNTS)
    assert collect_sorted(filled.read(AMOUNTS)) == [
        ("a", None, 20),
        ("a", 1, 17),
        ("b", 1, 33),
        ("b", 2, 5),
    ]


def test_daily_and_monthly_partitions_can_be_mixed(spark, warehouse):
    table = Table(
        "days", {"day": "date", "amount": "int"}, key=("day",), partition_by=("day",)
    )
    first_day = date(2025, 1, 2)
    second_day = date(2025, 1, 3)
    batches = [
        (BY_MONTH, [(first_day, 1), (second_day, 1), (None, 1)]),
        (BY_DAY, [(second_day, 2)]),
        (BY_MONTH, [(first_day, 3)]),
    ]
    for granularity, rows in batches:
        with Warehouse(spark, warehouse.path, granularity).load() as load:
            load.upsert(table, make_df(spark, "day date, amount int", rows))
    assert collect_sorted(warehouse.read(table)) == [
        (None, 1),
        (first_day, 3),
        (second_day, 2),
    ]


def test_distribute_routes_rows_to_multiple_tables(spark, warehouse):
    df = make_amounts_df(spark, ("a", 1, 10), ("a", 2, -1)).selectExpr(
        "*", "'negative' AS note", "IF(amount > 0, 'amounts', 'others') AS table_name"
    )
    with warehouse.load() as load:
        load.distribute(df, (AMOUNTS, OTHERS))
    assert collect_sorted(warehouse.read(AMOUNTS)) == [("a", 1, 10)]
    assert collect_sorted(warehouse.read(OTHERS)) == [("a", "negative")]


def test_concurrent_loads_of_different_tables_both_commit(spark, filled):
    with filled.load() as outer_load:
        outer_load.append(
            OTHERS, make_df(spark, "kind string, note string", [("a", "kept")])
        )
        with filled.load() as inner_load:
            inner_load.clear(AMOUNTS)
    assert collect_sorted(filled.read(OTHERS)) == [("a", "kept")]
    assert not filled.snapshot().has(AMOUNTS)


def test_concurrent_loads_of_same_table_fail_on_second_commit(spark, filled):
    with pytest.raises(ConcurrentLoadError), filled.load() as outer_load:
        outer_load.append(AMOUNTS, make_amounts_df(spark, ("c", 1, 1)))
        with filled.load() as inner_load:
            inner_load.clear(AMOUNTS)
    assert collect_sorted(filled.read(AMOUNTS)) == []


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(0, 3, 1, 1)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_partition_listing_uses_at_most_two_tasks_per_core(spark, warehouse):
    sc = spark.sparkContext
    table = Table("parts", {"id": "bigint", "part": "bigint"}, partition_by=("part",))
    with warehouse.load() as load:
        load.append(table, spark.range(300).selectExpr("id", "id AS part"))
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = warehouse.read(table)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(df) == [(i, i) for i in range(300)]
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= 2 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf
