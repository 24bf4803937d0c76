"""Test generic operators against brute-force results, using small blocks so that groups span many blocks."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from bourselake.operators import grid as pages
from bourselake.operators.columns import with_parsed
from bourselake.operators.correlation import find_most_correlated
from bourselake.operators.graphs import connected_components, page_rank
from bourselake.operators.joins import broadcast_if_small, look_up
from bourselake.operators.keys import assign_surrogate_keys
from bourselake.operators.ranking import first_per_group
from bourselake.operators.regression import fit_least_squares
from tests.builders import make_df, collect_sorted


def date_at_offset(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def lines() -> list[tuple]:
    """Return randomly ordered `(key, n, mark)` rows with gaps in `n`, mostly null `mark` values and one hot key."""
    rng = random.Random(1)
    return [
        (rng.choice("aaaabc"), n, n if rng.random() < 0.1 else None)
        for n in rng.sample(range(-50, 400), 200)
    ]


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing so small joins execute like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_skewed_group_is_reduced_before_shuffle(spark, capsys):
    first_per_group(
        spark.range(100).selectExpr("1 + id div 99 AS key", "id"), ["key"], "id DESC"
    ).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize(
    ("row_count", "broadcast"), [(1_500_000, True), (10**9, False)]
)
def test_broadcasts_only_small_lookup_tables(spark, capsys, row_count, broadcast):
    spark.range(10**10).join(broadcast_if_small(spark.range(row_count)), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, no_broadcast, how
):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 600 THEN id % 2 WHEN id < 899 THEN id END AS key"
    )
    lookup_df = spark.range(0, 700, 2).selectExpr("id AS key", "-id AS value")
    actual_df = look_up(skewed_df, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted(actual_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_sorted(
                    actual_df, "key", "spark_partition_id()"
                )
                if key in (0, 1)
            }
        )
        > 4
    )


def test_parsed_column_is_evaluated_once_when_filtered(spark, capsys):
    with_parsed(spark.range(3), digit="regexp_extract(string(id), '([12])')").where(
        "digit != ''"
    ).explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1


@pytest.mark.parametrize("stored_ids", [[], [0, 41]])
def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark, stored_ids):
    stored_df = make_df(
        spark, "key_id bigint", [(stored_id,) for stored_id in stored_ids]
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted(
            assign_surrogate_keys(
                spark.range(0, 500, 1, num_partitions), ["id"], stored_df, "key_id"
            )
        )
        for num_partitions in (1, 5)
    )
    new_ids = {key_id for _, key_id in single_partition_rows}
    assert single_partition_rows == multi_partition_rows
    assert len(new_ids) == 500 and min(new_ids) > max(stored_ids, default=0)


def test_grid_operators_follow_reading_order_within_each_page(spark):
    cells = [
        ["skip"],
        ["start"],
        ["a", "b"],
        ["c", None],
        ["", "d"],
        ["e"],
        ["end", "f"],
        ["g", "h", "i"],
    ]
    rows = [(1, 1, index // 3, index % 3, row) for index, row in enumerate(cells)] + [
        (1, 2, 0, 0, ["x", "y"])
    ]
    grid_df = make_df(
        spark,
        "file_id int, page_no int, table_no int, row_no int, cells array<string>",
        rows[::-1],
    )
    actual_df = (
        grid_df.transform(pages.rows_from, "cells[0] = 'start'")
        .transform(pages.rows_until, "cells[0] = 'end'", inclusive=True)
        .transform(pages.complete_rows)
        .transform(pages.promote_header)
    )
    assert collect_sorted(actual_df, "header", "cells") == [
        (["a", "b"], ["", "d"]),
        (["a", "b"], ["end", "f"]),
    ]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(300), 300)
    neighbours = {
        node: chain[max(index - 1, 0) : index + 2] for index, node in enumerate(chain)
    } | {500: [501], 501: [500]}
    nodes_df = make_df(
        spark,
        "graph int, node int, neighbours array<int>",
        [(1, *entry) for entry in neighbours.items()],
    )
    components_df = (
        connected_components(nodes_df, ["graph"])
        .select("component", "component_size")
        .distinct()
    )
    assert collect_sorted(components_df) == [(0, 300), (500, 2)]


def test_page_rank_redistributes_dangling_node_score(spark):
    rows = [
        (1, "a", ["b", "c"], [3.0, 1.0]),
        (1, "b", ["a"], [0.0]),
        (1, "c", ["a"], [2.0]),
    ]
    nodes_df = make_df(
        spark,
        "graph int, node string, neighbours array<string>, weights array<double>",
        rows,
    )
    transition_matrix = np.array([[0, 0.75, 0.25], [1 / 3, 1 / 3, 1 / 3], [1, 0, 0]])
    expected = np.full(3, 1 / 3) @ np.linalg.matrix_power(
        0.15 / 3 + 0.85 * transition_matrix, 4
    )
    scores = collect_sorted(page_rank(nodes_df, ["graph"], 0.85, 4), "node", "score")
    assert [score for _, score in scores] == pytest.approx(list(expected))


def test_most_correlated_peers_are_exact_when_group_spans_blocks(spark):
    rng = np.random.default_rng(3)
    series = rng.normal(size=(20, 30))
    series[1], series[2], series[3], series[4, :-1] = series[0], series[0], 0.1, 0.3
    series[5, 0] = 1e4
    series[6:][rng.random((14, 30)) < 0.3] = np.nan
    group_ids = [1] * 18 + [2, 3]
    expected = []
    for series_id, x in enumerate(series):
        candidates = []
        for peer_id, y in enumerate(series):
            overlap_mask = ~np.isnan(x + y)
            is_comparable = (
                overlap_mask.sum() >= 15
                and np.ptp(x[overlap_mask])
                and np.ptp(y[overlap_mask])
            )
            if (
                is_comparable
                and series_id != peer_id
                and group_ids[series_id] == group_ids[peer_id]
            ):
                candidates.append(
                    (
                        -round(np.corrcoef(x[overlap_mask], y[overlap_mask])[0, 1], 9),
                        peer_id,
                        overlap_mask.sum(),
                    )
                )
        expected += [
            (
                series_id,
                rank,
                peer_id,
                overlap_count,
                pytest.approx(-negated_corr, abs=1e-9),
            )
            for rank, (negated_corr, peer_id, overlap_count) in enumerate(
                sorted(candidates)[:3], 1
            )
        ]
    points = [
        (series_id, date_at_offset(offset), value)
        for (series_id, offset), value in np.ndenumerate(series)
        if not np.isnan(value)
    ]
    actual_df = find_most_correlated(
        make_df(spark, "id bigint, day date, value double", points),
        make_df(spark, "id bigint, group_id bigint", list(enumerate(group_ids))),
        count=3,
        min_shared=15,
        series_per_block=2,
    )
    assert (
        collect_sorted(actual_df, "id", "peer_rank", "peer_id", "shared", "correlation")
        == expected
    )


def test_least_squares_handles_collinear_features_and_empty_input(spark):
    df = spark.range(10).selectExpr(
        "double(id) AS x", "2d * id AS twice", "3d * id - 1 AS y"
    )
    fitted_expr, empty_fit_expr = (
        fit_least_squares(training_df, ["x", "twice"], "y")
        for training_df in (df, df.where("x < 0"))
    )
    assert collect_sorted(
        df, f"max(abs({fitted_expr} - y)) < 1e-9", f"max(abs({empty_fit_expr}))"
    ) == [(True, 0.0)]
