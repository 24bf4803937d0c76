"""Test that the partition count scales with the input while partition size stays bounded."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from bourselake.operators import shuffles
from bourselake.plans.prices import dating
from bourselake.plans.prices.bars import OHLCV_COLUMNS, build_daily_bars
from bourselake.plans.prices.indicators import compute_rolling_indicators
from tests.builders import collect_sorted


def make_market_data(spark, n_stocks: int):
    """Return 25 days of price lines for each of ``n_stocks`` stocks, and the stock master."""
    stocks_df = spark.range(n_stocks).selectExpr(
        "id AS stock_id", "string(id) AS symbol"
    )
    lines_df = stocks_df.selectExpr(
        "*", "explode(sequence(2, 26)) AS line_no"
    ).selectExpr(
        "symbol AS file_name",
        "line_no",
        "symbol",
        "string(DATE'2022-01-01' + 30 * line_no) AS trade_date",
        *(f"string(1 + stock_id * line_no % 17) AS {name}" for name in OHLCV_COLUMNS),
    )
    return lines_df, stocks_df


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


def test_rolling_indicators_partition_size_is_bounded(spark, monkeypatch):
    lines_df, stocks_df = make_market_data(spark, 800)
    expected = collect_sorted(
        compute_rolling_indicators(build_daily_bars(lines_df, stocks_df))
    )
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 500)
    indicators_df = compute_rolling_indicators(build_daily_bars(lines_df, stocks_df))
    assert get_max_partition_size(indicators_df) <= 1000
    assert collect_sorted(indicators_df) == expected and len(expected) == 20_000


@pytest.mark.parametrize("find_dates", [dating.discover_dates, dating.record_formats])
def test_lines_are_repartitioned_before_deduplication(
    spark, warehouse, written_plans, monkeypatch, find_dates
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 100)
    lines_df, _ = make_market_data(spark, 40)
    with warehouse.load() as load:
        dated_df = find_dates(load, lines_df.union(lines_df))(lines_df)
    assert collect_sorted(
        dated_df, "count(*)", "count_if(string(trade_date) = date_text)"
    ) == [(1000, 1000)]
    aggregate_input_plan = written_plans[0].rpartition("HashAggregate")[2]
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(_hash#\d+, (\d+)\)", aggregate_input_plan
    )
    assert re.search(r"hash\(.*line_no.*\) AS _hash", aggregate_input_plan)
    assert int(n_partitions) >= 20


def test_deduplicate_rows_preserves_nulls_and_avoids_single_file_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 100)
    df = spark.range(2000).selectExpr(
        "'a' AS file", "id % 500 AS line_no", "IF(id < 1000, NULL, 'x') AS text"
    )
    deduplicated_df = shuffles.deduplicate_rows(df)
    assert Counter(map(tuple, deduplicated_df.collect())) == {
        ("a", n, text): 1 for n in range(500) for text in (None, "x")
    }
    assert get_max_partition_size(deduplicated_df) <= 100
