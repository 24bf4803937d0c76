"""Forecast whether a client type will be a net buyer of a sector."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs, literal, over
from bourselake.functions.text import trimmed
from bourselake.operators.regression import Forecast, fit_least_squares
from bourselake.storage.scratch import materialize

logger = logging.getLogger(__name__)

SERIES_KEY = ("exchange_id", "kind", "client_type", "sec_code")
# The latest 1/TEST_DIVISOR of the dates is held out as the test set.
TEST_DIVISOR = 5
LOOKBACKS = (1, 3, 10)


def _build_features(flows: DataFrame) -> DataFrame:
    """Return one row per series and date, with `side` (+0.5 for a net buyer, else -0.5) and its lagged rolling sums."""
    daily_sides = (
        flows.where("client_type IS NOT NULL")
        .groupBy(
            *exprs(
                "exchange_id",
                "kind",
                f"{trimmed('client_type')} AS client_type",
                "sec_code",
                "flow_date",
            )
        )
        .agg(*exprs("coalesce(sum(net_value), 0) > 0 AS net_buyer"))
        .selectExpr("*", "IF(net_buyer, 0.5d, -0.5d) AS side")
    )
    windows = {
        n: over(SERIES_KEY, "flow_date", f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING")
        for n in LOOKBACKS
    }
    return daily_sides.selectExpr(
        "*",
        *(
            f"coalesce(sum(side) {window}, 0d) AS last_{n}"
            for n, window in windows.items()
        ),
    )


def forecast_direction(flows: DataFrame) -> Forecast:
    """Forecast `buy_probability` for the held-out dates from each series' recent trade direction.

    Investors execute large orders over several days, so recent direction predicts the next. The weights are
    fitted on the earlier dates only, by least squares, which minimises the Brier score used for evaluation.
    """
    observations = materialize(_build_features(flows))
    sorted_dates = "array_sort(collect_set(flow_date))"
    ((test_start,),) = observations.selectExpr(
        f"get({sorted_dates}, int(size({sorted_dates}) - ceil(size({sorted_dates}) / {TEST_DIVISOR})))"
    ).collect()
    is_test = f"flow_date >= {literal(test_start)}" if test_start else "false"
    predicted_side = fit_least_squares(
        observations.where(f"NOT {is_test}"), [f"last_{n}" for n in LOOKBACKS], "side"
    )
    forecasts = observations.where(is_test).selectExpr(
        *SERIES_KEY,
        "flow_date",
        "net_buyer",
        f"least(1d, greatest(0d, 0.5d + {predicted_side})) AS buy_probability",
    )
    (metrics,) = forecasts.selectExpr(
        "avg(pow(buy_probability - int(net_buyer), 2)) AS model_brier",
        "avg(pow(0.5d - int(net_buyer), 2)) AS coin_toss_brier",
    ).collect()
    logger.info("Flow direction forecast from %s: %s", test_start, metrics.asDict())
    return Forecast(forecasts, metrics.asDict())
