"""Models trained on daily bars: stock style clustering and next-day volume forecasting."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.functions.numbers import price_return
from bourselake.functions.sql import PRECEDING_FRAME, exprs, comma_join, literal
from bourselake.functions.statistics import is_non_constant
from bourselake.operators.regression import Forecast, fit_least_squares
from bourselake.plans.prices.bars import BAR_KEY, stock_history_window
from bourselake.storage.scratch import materialize

logger = logging.getLogger(__name__)

NUM_STYLE_CLUSTERS = 4
MIN_STYLE_BARS = 20
STYLE_FEATURES = {
    "volatility": f"stddev_samp({price_return('close_price', 'ldcp')})",
    "mean_log_volume": "avg(ln(volume))",
    "mean_log_price": "avg(ln(close_price))",
}

# Volume tends to revert to its short-term and long-term means.
VOLUME_WINDOW_FRAMES = {
    "to_last_3": "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING",
    "to_last_10": "ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING",
    "to_all_earlier": PRECEDING_FRAME,
}


def cluster_stocks_by_style(bars: DataFrame, seed: int = 1) -> DataFrame:
    """Cluster stocks with enough trading days using k-means on three standardised style features."""
    stock_features = materialize(
        bars.where("close_price > 0 AND ldcp > 0 AND volume > 0")
        .groupBy("stock_id")
        .agg(
            *exprs(
                "count(*) AS bar_count",
                *(f"{feature} AS {name}" for name, feature in STYLE_FEATURES.items()),
            )
        )
        .where(f"bar_count >= {MIN_STYLE_BARS}")
        .drop("bar_count")
        .hint("rebalance", "stock_id")
        .sortWithinPartitions("stock_id")
    )
    (scales,) = stock_features.selectExpr(
        *(
            f"struct(avg({name}), IF({is_non_constant(name)}, 1 / stddev_pop({name}), 0d))"
            for name in STYLE_FEATURES
        )
    ).collect()
    if not any(factor for _, factor in scales):
        return stock_features.selectExpr("*", "0 AS cluster_id")
    scaled_exprs = comma_join(
        f"({name} - {mean}d) * {factor}d"
        for name, (mean, factor) in zip(STYLE_FEATURES, scales)
    )
    vectors = stock_features.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_exprs})"))
    )
    model = KMeans(
        k=NUM_STYLE_CLUSTERS,
        seed=seed,
        maxIter=50,
        tol=0.01,
        predictionCol="cluster_id",
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def forecast_volume(bars: DataFrame, test_start: date) -> Forecast:
    """Forecast the log volume of each traded bar from `test_start` onwards, using only earlier bars.

    The model adjusts the previous bar's log volume by its deviation from the stock's trailing averages. Coefficients
    are fitted on bars before `test_start`; with no training data, the forecast falls back to the previous volume.
    """
    history = materialize(
        bars.where("volume > 0")
        .selectExpr(*BAR_KEY, "ln(volume) AS log_volume")
        .selectExpr(
            "*",
            f"lag(log_volume) {stock_history_window()} AS previous_log_volume",
            *(
                f"avg(log_volume) {stock_history_window(frame)} - lag(log_volume) {stock_history_window()} AS {name}"
                for name, frame in VOLUME_WINDOW_FRAMES.items()
            ),
        )
        .where("previous_log_volume IS NOT NULL")
    )
    is_test = f"trade_date >= {literal(test_start)}"
    training_set = history.where(f"NOT {is_test}")
    change_expr = fit_least_squares(
        training_set, list(VOLUME_WINDOW_FRAMES), "(log_volume - previous_log_volume)"
    )
    forecasts = history.where(is_test).selectExpr(
        *BAR_KEY,
        "log_volume",
        "previous_log_volume",
        f"previous_log_volume + {change_expr} AS predicted_log_volume",
    )
    (metrics,) = forecasts.selectExpr(
        "sqrt(avg(pow(predicted_log_volume - log_volume, 2))) AS model_rmse",
        "sqrt(avg(pow(previous_log_volume - log_volume, 2))) AS previous_bar_rmse",
    ).collect()
    logger.info("Volume forecast from %s: %s", test_start, metrics.asDict())
    return Forecast(forecasts, metrics.asDict())
