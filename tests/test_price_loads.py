"""Test merging downloads and quotes into the stock daily fact table."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter
from datetime import date

import pytest

from bourselake.operators import ranges
from bourselake.operators.ranges import (
    MIN_KEY,
    range_lower_bound_expr,
    compute_range_splits,
)
from bourselake.sources.tables import read_table
from tests.builders import make_price_bar, make_df, make_price_file, collect_sorted

HISTORY = make_price_file(
    "A_5.csv",
    [
        make_price_bar("A", "2023-12-29", 10),
        make_price_bar("A", "2024-01-03", 30),
        make_price_bar("A", "2024-01-05", 50),
    ],
)


def test_range_sizes_are_bounded_regardless_of_key_distribution(spark, monkeypatch):
    rng = random.Random(4)
    keys = {
        MIN_KEY,
        2**63 - 1,
        *range(300),
        *range(2**62, 2**62 + 200),
        *(rng.getrandbits(60) for _ in range(300)),
    }
    keys_df = make_df(spark, "id bigint", [(key,) for key in keys])
    lower_bounds = sorted(
        {MIN_KEY, *compute_range_splits(keys_df, {MIN_KEY: len(keys)}, 20)}
    )
    lower_bound_by_key = dict(
        collect_sorted(keys_df, "id", range_lower_bound_expr("id", lower_bounds))
    )
    assert lower_bound_by_key == {
        key: lower_bounds[bisect_right(lower_bounds, key) - 1] for key in keys
    }
    range_sizes = Counter(lower_bound_by_key.values())
    assert (
        max(range_sizes.values()) <= 20
        and len(range_sizes) < 70
        and compute_range_splits(keys_df, range_sizes, 20) == {}
    )
    monkeypatch.setattr(ranges, "MOST_RANGES", 4)
    assert len(compute_range_splits(keys_df, {MIN_KEY: len(keys)}, 20)) < 15
