"""Statistical aggregates that return null for a constant series, instead of floating-point noise or an error."""

from __future__ import annotations

# A relative range this small is floating-point noise caused by differences in summation order.
_NOISE_TOLERANCE = 1e-14


def is_non_constant(value: str) -> str:
    """Check whether the group's values vary by more than the noise tolerance."""
    return (
        f"(max({value}) - min({value}) > {_NOISE_TOLERANCE} * (1 + abs(max({value}))))"
    )


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation of two columns. Any nulls must occur in the same rows of both."""
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {is_non_constant(x)} AND {is_non_constant(y)} THEN {pearson} END"


def slope(y: str, x: str) -> str:
    """Return the slope of the least-squares regression of `y` on `x`, fitted with an intercept."""
    return f"CASE WHEN {is_non_constant(x)} THEN try_divide(covar_pop({x}, {y}), var_pop({x})) END"
