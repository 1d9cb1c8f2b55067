"""Exact summary statistics, including quantiles, for groups of any size.

Spark's exact `percentile` holds a group's values in a single task's memory, so it is used only when
row counts confirm that every group is small. For larger groups, a quantile sketch first brackets each
quantile with lower and upper bounds. Only values within those bounds need to stay distinct; the rest,
about 99.8%, are aggregated into a few counts before the shuffle, followed by a distributed sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal
from creditloom.operators.frames import unpivot_features
from creditloom.operators.ordering import with_running_totals
from creditloom.session import materialize

SMALL_GROUP_THRESHOLD = 100_000
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; each bracket allows for twice that.
SKETCH_ACCURACY = 10_000
MAX_BROADCAST_GROUPS = 100_000

MOMENTS = {
    "n_rows": "count(*)",
    "n_values": "count(value)",
    "mean_value": "avg(value)",
    "std_value": "stddev_samp(value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def summarize(
    df: DataFrame,
    group_col: str,
    probabilities: Sequence[float],
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute the MOMENTS and exact `quantiles` of the `value` column for each non-null `group_col` key.

    `probabilities` must be in ascending order. Null values are ignored. The quantile for probability p
    is interpolated at position p * (n - 1) of the sorted values.
    `df` is scanned more than once, so it should be read from storage or materialized.
    """
    group_sizes_df = df.groupBy(group_col).count()
    num_groups, max_group_size = group_sizes_df.selectExpr(
        "count(*)", "coalesce(max(count), 0)"
    ).first()
    if max_group_size <= small_group_threshold:
        return df.groupBy(group_col).agg(
            *columns(MOMENTS, quantiles=f"percentile(value, {literal(probabilities)})")
        )

    margin = 2 / SKETCH_ACCURACY
    bound_probabilities = [
        min(max(p + sign * margin, 0.0), 1.0) for p in probabilities for sign in (-1, 1)
    ]
    sketch_expr = (
        f"percentile_approx(value, {literal(bound_probabilities)}, {SKETCH_ACCURACY})"
    )
    summary_df = materialize(
        df.groupBy(group_col).agg(*columns(MOMENTS, ends=sketch_expr))
    )
    brackets_df = summary_df.select(group_col, "n_values", "ends")
    bracketed_df = df.filter("value IS NOT NULL").join(
        F.broadcast(brackets_df) if num_groups <= MAX_BROADCAST_GROUPS else brackets_df,
        group_col,
    )
    value_counts_df = bracketed_df.groupBy(
        group_col, *columns(value=_clamp_to_brackets(len(probabilities)))
    ).count()
    cumulative_counts_df = with_running_totals(
        value_counts_df, group_col, "value", ["count"]
    )
    quantiles_df = cumulative_counts_df.groupBy(group_col).agg(
        *columns(
            quantiles=f"array({', '.join(map(_interpolate_quantile, probabilities))})"
        )
    )
    return summary_df.drop("ends").join(quantiles_df, group_col, "left")


def compute_medians(
    df: DataFrame, column_names: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each given column, or None if the column has no non-null values."""
    summary_df = summarize(unpivot_features(df, column_names), "feature", [0.5])
    return dict.fromkeys(column_names) | dict(
        summary_df.selectExpr("feature", "quantiles[0]").collect()
    )


def _clamp_to_brackets(num_brackets: int) -> str:
    """Build a SQL expression that clamps values outside all brackets to an adjacent bracket's bound.

    Clamping does not affect the requested quantiles. Values in small groups are left unchanged because
    their brackets may be narrower than one rank.
    """
    when_clauses = " ".join(
        f"WHEN value <= ends[{2 * i + 1}] THEN greatest(value, ends[{2 * i}])"
        for i in range(num_brackets)
    )
    return f"CASE WHEN n_values < {4 * SKETCH_ACCURACY} THEN value {when_clauses} ELSE ends[{2 * num_brackets - 1}] END"


def _interpolate_quantile(share: float) -> str:
    position = f"({literal(share)} * (total_count - 1))"
    lower, upper = (
        f"min(value) FILTER (WHERE running_count > {round_func}({position}))"
        for round_func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
