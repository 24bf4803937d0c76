"""Linear models fitted in one aggregation and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from bourselake.functions.sql import comma_join


class Forecast(NamedTuple):
    """Forecasts for a holdout set, with the model and baseline errors (None if the holdout set is empty)."""

    rows: DataFrame
    errors: Mapping[str, float | None]


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> str:
    """Regress `target` on non-null features and an intercept, and return the prediction as a SQL expression.

    Spark aggregates the normal equations, so only a small matrix is collected regardless of the row count.
    Collinear features get the minimum-norm solution, and an empty input yields a prediction of 0.
    """
    terms = ["1d", *features]
    sums = comma_join(
        f"array({comma_join(f'coalesce(sum({x} * {y}), 0d)' for y in (*terms, target))})"
        for x in terms
    )
    ((moments,),) = df.selectExpr(f"array({sums})").collect()
    equations = np.array(moments)
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[0]
    return (
        "("
        + " + ".join(
            f"double('{float(weight)!r}') * {term}"
            for weight, term in zip(weights, terms)
        )
        + ")"
    )
