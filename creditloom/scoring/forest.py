"""Boosted-tree models, stored as one row per node and applied to Arrow batches of feature vectors.

Models are small enough to serialize with each task, so scoring is a projection without a shuffle. Trees are
not compiled to nested CASE expressions because thousands of branches overwhelm Spark's code generation.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import literal, one_of
from creditloom.operators.arrays import lists_to_matrix
from creditloom.preparation.matrix import MODEL_FEATURES, assemble_vectors
from creditloom.scoring.decisions import with_decision
from creditloom.session import collect_bounded, create_small_df
from creditloom.sources.schemas import SCHEMAS

MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A tree node. Splits route values below the threshold to `yes_id`, nulls to `missing_id` and others to `no_id`.

    A leaf points to itself and holds log-odds. `cover` is the training weight that reached the node.
    """

    node_id: int
    tree_no: int
    node_depth: int
    is_leaf: bool
    feature: str
    threshold: float
    yes_id: int
    no_id: int
    missing_id: int
    leaf_value: float
    gain: float
    cover: float

    @classmethod
    def leaf(
        cls, node_id: int, tree_no: int, node_depth: int, value: float, cover: float
    ) -> "Node":
        return cls(
            node_id,
            tree_no,
            node_depth,
            True,
            "",
            0.0,
            node_id,
            node_id,
            node_id,
            value,
            0.0,
            cover,
        )


class Forest:
    """Array-backed tree ensemble that scores vectors of `features`. Any other feature is treated as null."""

    def __init__(self, nodes: Sequence[Node], features: Sequence[str] = MODEL_FEATURES):
        nodes = sorted(
            nodes, key=lambda node: (node.tree_no, node.node_depth, node.node_id)
        )
        index_by_id = {node.node_id: i for i, node in enumerate(nodes)}
        self.features = list(features)
        self.column = np.zeros(len(nodes), dtype=np.intp)
        self.children = np.zeros((len(nodes), 3), dtype=np.intp)
        for i, node in enumerate(nodes):
            self.children[i] = index_by_id[node.missing_id]
            if node.feature in self.features:
                self.column[i] = self.features.index(node.feature)
                self.children[i, :2] = index_by_id[node.yes_id], index_by_id[node.no_id]
        self.threshold = np.array([node.threshold for node in nodes])
        self.value = np.array([node.leaf_value for node in nodes])
        self.cover = np.array([node.cover for node in nodes])
        self.roots = [i for i, node in enumerate(nodes) if node.node_depth == 0]
        self.depth = max((node.node_depth for node in nodes), default=0)

    def tree_outputs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf value for each row."""
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        has_missing = np.isnan(values).any()
        for root in self.roots:
            node_idx = np.full(len(matrix), root)
            for _ in range(self.depth):
                feature_values = values.take(row_offsets + self.column.take(node_idx))
                branch_idx = 3 * node_idx + (
                    feature_values >= self.threshold.take(node_idx)
                )
                node_idx = self.children.take(
                    branch_idx + 2 * np.isnan(feature_values)
                    if has_missing
                    else branch_idx
                )
            yield self.value.take(node_idx)

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's log-odds, summed over all trees."""
        return sum(self.tree_outputs(matrix), np.zeros(len(matrix)))

    def margin(self) -> Column:
        """Return an expression that computes log-odds from the `features` column."""

        @F.arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            return pa.array(self.margins(lists_to_matrix(vectors)))

        return margin("features")

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin`, `probability` and `predicted` to a DataFrame with a `features` column."""
        return with_decision(df.withColumn("margin", self.margin()))


def score_customers(matrix: DataFrame, model_id: str, forest: Forest) -> DataFrame:
    """Score every row of a model matrix, including rows with missing features, and tag it with `model_id`."""
    scored_df = forest.score(assemble_vectors(matrix))
    return scored_df.selectExpr(
        "customer_id",
        f"{literal(model_id)} AS model_id",
        "margin",
        "probability",
        "predicted",
    )


def load_forests(nodes_df: DataFrame, model_ids: Sequence[str]) -> dict[str, Forest]:
    """Load the given models from a node table, skipping any without stored trees."""
    filtered_df = nodes_df.filter(one_of("model_id", model_ids)).select(
        "model_id", *Node._fields
    )
    nodes_by_model: dict[str, list[Node]] = {}
    for model_id, *node_fields in collect_bounded(filtered_df, MAX_NODES, "tree nodes"):
        nodes_by_model.setdefault(model_id, []).append(Node(*node_fields))
    return {
        model_id: Forest(nodes_by_model[model_id])
        for model_id in model_ids
        if model_id in nodes_by_model
    }


def load_forest(nodes_df: DataFrame, model_id: str) -> Forest:
    forests = load_forests(nodes_df, [model_id])
    if not forests:
        raise LookupError(f"{model_id} has no stored trees")
    return forests[model_id]


def build_node_table(
    spark: SparkSession, model_id: str, nodes: Sequence[Node]
) -> DataFrame:
    """Convert a model's nodes to a DataFrame with the `model_nodes` storage schema."""
    rows = ((node.node_id, model_id, *node[1:]) for node in nodes)
    return create_small_df(spark, rows, SCHEMAS["model_nodes"]).coalesce(1)
