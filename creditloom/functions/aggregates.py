"""Two-phase aggregation: compute partial aggregates per group, then merge them over a window."""

import re
from collections.abc import Mapping

# Maps each aggregate function to the function that merges its partial results.
MERGE_FUNCTIONS = {
    "min": "min",
    "max": "max",
    "sum": "sum",
    "count": "sum",
    "count_if": "sum",
}
AGGREGATE_PATTERN = re.compile(rf"\b({'|'.join(MERGE_FUNCTIONS)})\([^()]+\)")


def subtotals(agg_exprs: Mapping[str, str]) -> dict[str, str]:
    """Return the partial aggregate expressions for `agg_exprs`. Averages are split into a sum and a count."""
    return {
        _partial_agg_alias(name, match): match[0]
        for name, expr in agg_exprs.items()
        for match in AGGREGATE_PATTERN.finditer(_rewrite_avg_as_sum_count(expr))
    }


def merged_over(agg_exprs: Mapping[str, str], window: str) -> dict[str, str]:
    """Rewrite `agg_exprs` to merge the partial aggregates from `subtotals` over `window`."""

    def build_merge_expr(name: str, expr: str) -> str:
        return AGGREGATE_PATTERN.sub(
            lambda match: f"{MERGE_FUNCTIONS[match[1]]}({_partial_agg_alias(name, match)}) OVER ({window})",
            expr,
        )

    return {
        name: build_merge_expr(name, _rewrite_avg_as_sum_count(expr))
        for name, expr in agg_exprs.items()
    }


def _rewrite_avg_as_sum_count(expr: str) -> str:
    return re.sub(r"\bavg\((\w+)\)", r"try_divide(sum(1D * \1), count(\1))", expr)


def _partial_agg_alias(name: str, match: re.Match) -> str:
    return f"_{name}_{match.start()}"
