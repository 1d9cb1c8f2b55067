"""Exact Shapley values for a forest's margins, marginalising absent features by cover (path-dependent TreeSHAP).

The value function is a sum of one term per leaf, and each term depends on a customer only through which
of the leaf's few path conditions they satisfy. Each leaf's Shapley values are therefore precomputed for
all such patterns, so explaining a customer only takes table lookups (Lundberg et al., 2020; Yang, 2021).
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal
from creditloom.operators.arrays import matrix_to_lists, lists_to_matrix
from creditloom.scoring.forest import Forest

# A leaf's lookup table doubles in size with each tree level.
MAX_DEPTH = 10


class PathCondition(NamedTuple):
    """The condition on one feature along a root-to-leaf path, and the fraction of training weight that met it."""

    low: float = -math.inf
    high: float = math.inf
    allows_null: bool = True
    share: float = 1.0


def explain(
    df: DataFrame, forest: Forest, keep: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return one row per input row and feature, with its value, its `contribution` and the model's `base_value`.

    An input row's contributions and the base value sum to its margin.
    """
    if forest.depth > MAX_DEPTH:
        raise ValueError(
            f"trees of depth {forest.depth} are too deep to tabulate; the limit is {MAX_DEPTH}"
        )
    leaves = [
        leaf for root in forest.roots for leaf in _iter_leaf_paths(forest, root, {})
    ]
    base_value = math.fsum(
        value * math.prod(condition.share for condition in path.values())
        for path, value in leaves
    )
    tables = [
        (
            path,
            value
            * _build_unit_shapley_table(
                [condition.share for condition in path.values()]
            ),
        )
        for path, value in leaves
        if path
    ]

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(_lookup_contributions(lists_to_matrix(vectors), tables))

    feature_cols = columns(
        feature=f"{literal(forest.features)}[place]", feature_value="features[place]"
    )
    return (
        df.select(
            *keep, "features", compute_contributions("features").alias("contributions")
        )
        .selectExpr(
            *keep,
            "features",
            "posexplode_outer(contributions) AS (place, contribution)",
        )
        .select(
            *keep,
            *feature_cols,
            "contribution",
            *columns(base_value=literal(base_value)),
        )
    )


def _iter_leaf_paths(
    forest: Forest, node: int, path: dict[int, PathCondition]
) -> Iterator[tuple[dict[int, PathCondition], float]]:
    """Yield the path conditions, keyed by feature index, and the value of each leaf under `node`."""
    yes, no, missing = forest.children[node].tolist()
    if yes == node:
        yield path, forest.value[node]
    elif yes == no:
        yield from _iter_leaf_paths(forest, yes, path)
    else:
        column = int(forest.column[node])
        threshold = float(forest.threshold[node])
        low, high, allows_null, share = path.get(column, PathCondition())
        for child, bounds in (
            (yes, (low, min(high, threshold))),
            (no, (max(low, threshold), high)),
        ):
            child_share = float(
                forest.cover[child] / (forest.cover[yes] + forest.cover[no])
            )
            condition = PathCondition(
                *bounds, allows_null and child == missing, share * child_share
            )
            yield from _iter_leaf_paths(forest, child, path | {column: condition})


def _build_unit_shapley_table(shares: list[float]) -> np.ndarray:
    """Build the table of Shapley values, indexed by feature and pattern, for a leaf of value 1.

    The value function is a product with one factor per feature: its cover share if absent, and 1 or 0 if
    present. A feature's Shapley value is the change in its factor times the integral of the other factors
    as they all move from absent to present (Owen, 1972). The integrand is a polynomial, which
    Gauss-Legendre quadrature integrates exactly.
    """
    patterns, points, weights = _build_quadrature(len(shares))
    delta = patterns - shares
    factors = shares + points[:, None, None] * delta
    other_factors = factors.prod(axis=2, keepdims=True) / factors
    return np.ascontiguousarray(
        (delta * (weights[:, None, None] * other_factors).sum(axis=0)).T
    )


@cache
def _build_quadrature(features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all pass/fail patterns for the given feature count, and quadrature points and weights on [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss((features + 1) // 2)
    return (
        (np.arange(2**features)[:, None] >> np.arange(features)) & 1,
        (points + 1) / 2,
        weights / 2,
    )


def _lookup_contributions(
    matrix: np.ndarray, tables: list[tuple[dict[int, PathCondition], np.ndarray]]
) -> np.ndarray:
    values = np.ascontiguousarray(matrix.T)
    is_null = np.isnan(values)
    totals = np.zeros_like(values)
    for path, table in tables:
        pattern = np.zeros(len(matrix), dtype=np.uint16)
        for bit, (column, (low, high, allows_null, _)) in enumerate(path.items()):
            in_range = (values[column] >= low) & (values[column] < high)
            pattern |= (
                in_range | is_null[column] if allows_null else in_range
            ) * np.uint16(1 << bit)
        pattern = pattern.astype(np.intp)
        for column, contribution_by_pattern in zip(path, table, strict=True):
            totals[column] += contribution_by_pattern.take(pattern)
    return totals.T
