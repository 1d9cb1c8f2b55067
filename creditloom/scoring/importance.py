"""Feature importance from linear weights, split gains, Shapley attributions and permutation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.groups import BEHAVIORAL
from creditloom.functions import (
    columns,
    literal,
    one_of,
    random_index,
    random_ticket,
    rows_of,
)
from creditloom.operators.arrays import matrix_to_lists, lists_to_matrix
from creditloom.operators.auc import auc_by_position
from creditloom.preparation.matrix import LABEL
from creditloom.scoring.forest import Forest
from creditloom.scoring.linear import INTERCEPT
from creditloom.session import materialize

TOP_FEATURES = 15
TOP_SIGNALS = 5
RING_SIZE = 4096


def compute_tree_importance(nodes: DataFrame) -> DataFrame:
    """Return the mean gain of each split feature, normalised to sum to 1 per model."""
    gains = (
        nodes.filter("NOT is_leaf")
        .groupBy("model_id", "feature")
        .agg(*columns(gain="avg(gain)"))
    )
    return gains.selectExpr(
        "model_id",
        "feature",
        "gain / sum(gain) OVER (PARTITION BY model_id) AS importance",
    )


def compute_linear_importance(weights: DataFrame) -> DataFrame:
    """Return the absolute weight of each standardised feature per model."""
    features = weights.filter(f"feature <> {literal(INTERCEPT)}")
    return features.selectExpr("model_id", "feature", "abs(weight) AS importance")


def top_features(importances: DataFrame, count: int = TOP_FEATURES) -> DataFrame:
    """Return each model's `count` most important features, breaking ties by name."""
    rank = "row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS importance_rank"
    model_cols = importances.drop("feature", "importance").columns
    return importances.selectExpr(*model_cols, rank, "feature", "importance").filter(
        f"importance_rank <= {count}"
    )


def rank_warning_signals(
    explanations: DataFrame, count: int = TOP_SIGNALS
) -> DataFrame:
    """Return the top behavioural features by mean absolute contribution, with their direction of effect."""
    covariance = "covar_pop(feature_value, contribution)"
    is_constant = "min(feature_value) = max(feature_value) OR min(contribution) = max(contribution)"
    direction = f"""CASE WHEN {is_constant} THEN 'none'
        WHEN {covariance} > 0 THEN 'higher_is_riskier' WHEN {covariance} < 0 THEN 'lower_is_riskier' ELSE 'none' END"""
    return (
        explanations.filter(one_of("feature", BEHAVIORAL.features))
        .groupBy("feature")
        .agg(
            *columns(
                mean_abs_contribution="avg(abs(contribution))", direction=direction
            )
        )
        .selectExpr(
            "row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS signal_rank",
            "*",
        )
        .filter(f"signal_rank <= {count}")
    )


def compute_permutation_importance(rows: DataFrame, forest: Forest) -> DataFrame:
    """Compute the drop in AUC when each feature in turn is permuted across customers.

    Customers are randomly assigned to buckets of a few thousand, and values are cyclically shifted by one
    row within each bucket. This uses every value exactly once and needs a single shuffle for all features.
    """
    customers = materialize(rows.select("customer_id", LABEL, "features"))
    row_count = customers.count()
    bucket = random_index("customer_id", "ring", max(row_count // RING_SIZE, 1))
    window = f"OVER (PARTITION BY {bucket} ORDER BY {random_ticket('customer_id', 'seat')}, customer_id)"
    paired = customers.selectExpr(
        "*", f"coalesce(lead(features) {window}, first(features) {window}) AS donated"
    )

    @F.arrow_udf("array<double>")
    def compute_margins(vectors: pa.Array, permuted_vectors: pa.Array) -> pa.Array:
        """Return the baseline margin followed by one margin per permuted feature."""
        matrix = lists_to_matrix(vectors)
        permuted = lists_to_matrix(permuted_vectors)
        masks = np.eye(len(forest.features) + 1, len(forest.features), k=-1, dtype=bool)
        return matrix_to_lists(
            np.column_stack(
                [forest.margins(np.where(mask, permuted, matrix)) for mask in masks]
            ).round(6)
        )

    aucs = auc_by_position(
        paired, compute_margins("features", "donated"), LABEL, row_count
    )
    trials = range(len(forest.features) + 1)
    pivot_cols = columns(
        {
            f"auc_{trial}": f"max(auc) FILTER (WHERE position = {trial})"
            for trial in trials
        }
    )
    unpivot_expr = rows_of(
        {
            "feature": literal(name),
            "baseline_auc": "auc_0",
            "permuted_auc": f"auc_{trial}",
        }
        for trial, name in enumerate(forest.features, start=1)
    )
    return (
        aucs.agg(*pivot_cols)
        .selectExpr(unpivot_expr)
        .selectExpr("*", "baseline_auc - permuted_auc AS auc_drop")
    )
