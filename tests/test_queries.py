"""Check named queries against DuckDB reference SQL, and check invariants where no exact result exists."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest

from bourselake.plans import crosscheck
from bourselake.plans.named import QUERIES
from tests.crosscheck import connect
from tests.plans import get_physical_plan, capture_write_plans


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def outcome(request, spark, awkward_dir):
    """Run each query at most once, submitting those of the selected tests to a thread pool up front.

    Each result includes the query's physical plan and the plans of all its writes, from any of its threads.
    """
    write_plans = defaultdict(list)
    patch = pytest.MonkeyPatch()
    capture_write_plans(
        patch,
        lambda plan: write_plans[
            spark.sparkContext.getLocalProperty("tested.query")
        ].append(plan),
    )

    def run_query(name: str) -> QueryResult:
        spark.sparkContext.setLocalProperty("tested.query", name)
        result_df = QUERIES[name](spark, awkward_dir)
        return QueryResult(
            result_df.toArrow(),
            "\n".join([get_physical_plan(result_df), *write_plans[name]]),
        )

    selected_queries = [
        item.callspec.params.get("query")
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        name: pool.submit(run_query, name)
        for name in QUERIES
        if name in selected_queries
    }

    def get_result(name: str) -> QueryResult:
        if name not in futures:
            futures[name] = pool.submit(run_query, name)
        return futures[name].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.fixture(scope="module")
def duck(awkward_dir):
    return connect(awkward_dir)


def run_reference_query(conn, name: str) -> pa.Table:
    return conn.sql(crosscheck.statement(name)).to_arrow_table()


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in documentation] == []


@pytest.mark.parametrize("query", QUERIES)
def test_plan_has_no_unscalable_operators(outcome, query):
    plan = outcome(query).plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    # A single-partition shuffle is only allowed for global aggregates, where each upstream task emits one row.
    assert all(
        "keys=[]" in child_node
        for child_node in re.findall("Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize("query", ["daily_ingest"])
def test_captured_load_plan_includes_write_plans(outcome, query):
    assert "Window" in outcome(query).plan


@pytest.mark.parametrize(
    ("query", "id_column", "stored_ids"),
    [
        (
            "market_type_dimension_load",
            "market_type_id",
            "SELECT max(lookup_id) FROM flow_lookups",
        ),
        (
            "flow_lookup_list_load",
            "lookup_id",
            "SELECT max(lookup_id) FROM flow_lookups",
        ),
    ],
)
def test_new_ids_are_unique_and_above_existing_max(
    outcome, duck, query, id_column, stored_ids
):
    ids = outcome(query).rows[id_column].to_pylist()
    assert len(set(ids)) == len(ids)
    assert min(ids) > duck.sql(stored_ids).fetchall()[0][0]


@pytest.mark.parametrize(
    "query", ["client_combo_upsert", "flow_warehouse_load", "stream_flow_warehouse"]
)
def test_combo_ids_are_unique_and_existing_ids_are_preserved(outcome, duck, query):
    def get_natural_key(row):
        return row["client_type_id"], row["market_type_name"], row["sector_id"]

    existing_ids = {
        get_natural_key(row): row["stored_combo_id"]
        for row in run_reference_query(duck, "client_combo_upsert").to_pylist()
    }
    ((max_existing_id,),) = duck.sql("SELECT max(combo_id) FROM flow_combos").fetchall()
    key_id_pairs = {
        (get_natural_key(row), row["combo_id"])
        for row in outcome(query).rows.to_pylist()
    }
    assert (
        len(key_id_pairs)
        == len(existing_ids)
        == len({combo_id for _, combo_id in key_id_pairs})
    )
    for key, combo_id in key_id_pairs:
        assert (
            combo_id > max_existing_id
            if existing_ids[key] is None
            else combo_id == existing_ids[key]
        )


def test_replayed_flows_map_natural_keys_to_combo_ids_one_to_one(outcome):
    rows = outcome("flow_quarantine_replay").rows.to_pylist()
    assert all(
        (row["combo_id"] is None) == (row["status"] == "quarantined") for row in rows
    )
    loaded_rows = [row for row in rows if row["status"] == "loaded"]
    key_id_pairs = {
        (
            (row["client_type"], row["market_type_name"], row["sec_code"]),
            row["combo_id"],
        )
        for row in loaded_rows
    }
    assert (
        0
        < len(key_id_pairs)
        == len(dict(key_id_pairs))
        == len(set(dict(key_id_pairs).values()))
    )


def test_coverage_estimates_are_within_five_percent(outcome, duck):
    exact = {
        row["period"]: row
        for row in run_reference_query(duck, "exact_price_coverage").to_pylist()
    }
    for row in outcome("approx_price_coverage").rows.to_pylist():
        assert row["symbol_estimate"] == pytest.approx(
            exact[row["period"]]["symbols"], rel=0.05, abs=2
        )
        assert row["bar_estimate"] == pytest.approx(
            exact[row["period"]]["bars"], rel=0.05, abs=2
        )


def test_volume_quantile_rank_error_is_within_half_a_percent(outcome, duck):
    exact = {
        (row["exchange_id"], row["month_start"]): row
        for row in run_reference_query(duck, "sorted_monthly_volumes").to_pylist()
    }
    for row in outcome("approx_volume_quantiles").rows.to_pylist():
        volumes = exact[row["exchange_id"], row["month_start"]]["volumes"]
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(volumes)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(volumes))
            assert row[f"volume_p{percentile}"] in volumes[min_rank - 1 : max_rank]


def test_style_clusters_are_compact_and_stable(outcome):
    stocks = outcome("stock_style_clusters").rows.to_pandas()
    features = stocks[["volatility", "mean_log_volume", "mean_log_price"]].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids = stocks["cluster_id"].to_numpy()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.65 * (points**2).sum()


def test_volume_forecast_beats_previous_bar_baseline_on_holdout(outcome):
    bars = outcome("volume_forecast").rows.to_pandas()
    model_rmse, baseline_rmse = (
        np.sqrt(((bars[column] - bars["log_volume"]) ** 2).mean(skipna=False))
        for column in ("predicted_log_volume", "previous_log_volume")
    )
    assert model_rmse <= 0.95 * baseline_rmse


def test_direction_forecast_beats_chance_on_holdout(outcome):
    predictions = outcome("flow_direction_forecast").rows.to_pandas()
    assert predictions["buy_probability"].between(0, 1).all()
    assert (
        (predictions["buy_probability"] - predictions["net_buyer"]) ** 2
    ).mean() <= 0.24


def test_influence_scores_sum_to_one_per_exchange(outcome):
    totals = defaultdict(float)
    for row in outcome("broker_influence_rank").rows.to_pylist():
        totals[row["exchange_id"]] += row["score"]
    assert list(totals.values()) == pytest.approx([1] * len(totals))
