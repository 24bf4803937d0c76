"""Test that models avoid look-ahead bias, handle insufficient data and recover known patterns."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from bourselake.plans.flows.cleaning import clean_flows
from bourselake.plans.flows.forecast import forecast_direction
from bourselake.plans.prices.models import forecast_volume, cluster_stocks_by_style
from bourselake.sources.tables import read_table
from tests.builders import (
    write_source_tables,
    make_flow_line,
    make_flow_file,
    make_df,
    collect_sorted,
)

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(40)]
BARS_SCHEMA = "stock_id bigint, trade_date date, close_price decimal(18,4), ldcp decimal(18,4), volume bigint"


def make_price_history(stock_id: int, volumes: list[int]) -> list[tuple]:
    return [
        (stock_id, day, Decimal(5), Decimal(5), volume)
        for day, volume in zip(DAYS, volumes)
    ]


def test_volume_forecast_has_no_look_ahead_bias(spark):
    volumes = random.Random(6).choices(range(100, 900), k=40)
    volumes_with_outlier = [*volumes[:35], 10**9, *volumes[36:]]
    baseline, perturbed = (
        forecast_volume(
            make_df(spark, BARS_SCHEMA, make_price_history(1, series)), DAYS[30]
        )
        for series in (volumes, volumes_with_outlier)
    )
    baseline_predictions, perturbed_predictions = (
        [
            value
            for _, value in collect_sorted(
                forecast.rows, "trade_date", "predicted_log_volume"
            )
        ]
        for forecast in (baseline, perturbed)
    )
    assert baseline_predictions[:6] == pytest.approx(
        perturbed_predictions[:6]
    ) and baseline_predictions[6] != pytest.approx(perturbed_predictions[6])
    assert baseline.errors["model_rmse"] < perturbed.errors["model_rmse"]


def test_forecast_falls_back_to_previous_volume_without_training_data(spark):
    forecast = forecast_volume(
        make_df(spark, BARS_SCHEMA, make_price_history(1, [5, 70, 0, 900])), DAYS[0]
    )
    assert collect_sorted(
        forecast.rows, "predicted_log_volume = previous_log_volume"
    ) == [(True,), (True,)]
    assert forecast.errors["model_rmse"] == forecast.errors["previous_bar_rmse"]


@pytest.mark.parametrize("last_net", ["5", "(5)"])
@pytest.mark.parametrize(("day_count", "probability"), [(1, 0.5), (5, 1.0)])
def test_direction_forecast_uses_only_prior_days(
    spark, tmp_path, day_count, probability, last_net
):
    net_values = ["5"] * (day_count - 1) + [last_net]
    rows = [
        row
        for day, net_value in zip(DAYS, net_values)
        for row in make_flow_file(
            f"fipi/y/{day:%d-%m-%Y}fipi.csv", [make_flow_line("A", "S", "M", net_value)]
        )
    ]
    forecast = forecast_direction(
        clean_flows(
            read_table(
                spark, write_source_tables(tmp_path, flow_rows=rows), "flow_rows"
            )
        )
    )
    assert collect_sorted(forecast.rows, "buy_probability") == [
        (pytest.approx(probability),)
    ]


@pytest.mark.parametrize(
    ("volumes", "cluster_count"), [([], 0), ([7, 7], 1), ([7, 7, 9000], 2)]
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(
    spark, volumes, cluster_count
):
    bars = [
        row
        for stock_id, volume in enumerate(volumes)
        for row in make_price_history(stock_id, [volume] * 20)
    ]
    clusters = collect_sorted(
        cluster_stocks_by_style(
            make_df(spark, BARS_SCHEMA, bars + make_price_history(99, [1] * 19))
        ),
        "cluster_id",
    )
    assert len(clusters) == len(volumes) and len(set(clusters)) == cluster_count
