"""Tolerance-based rounding and comparison of doubles, so results do not depend on summation order.

A distributed mean can fall a few ULPs to either side of a rounding midpoint or a threshold.
Values within TOLERANCE of such a boundary are therefore treated as equal to it.
"""

from creditloom.functions.text import literal

TOLERANCE = 1e-8


def rounded(value: str, decimals: int, tolerance: float = TOLERANCE) -> str:
    """Round to `decimals` places, with ties rounded away from zero."""
    return f"round(({value}) + signum({value}) * {literal(tolerance)}, {decimals})"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def above(value: str, cut: float) -> str:
    return f"{value} > {literal(cut + TOLERANCE)}"


def below(value: str, cut: float) -> str:
    return f"{value} < {literal(cut - TOLERANCE)}"


def at_least(value: str, cut: float) -> str:
    return f"{value} >= {literal(cut - TOLERANCE)}"
