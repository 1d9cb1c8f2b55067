"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each task contracts its local edges before every iteration, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each non-root node in `edges` (node, other). A component's root is its smallest node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
            )
            num_edges += len(batch)
            if num_edges >= edges_per_task:
                yield _contract_to_stars(np.hstack(buffer))
                buffer, num_edges = [], 0
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    while True:
        edges = materialize(edges.select("node", "other").filter("node <> other"))
        num_tasks = edges.count() // edges_per_task + 1
        edges = materialize(
            edges.coalesce(num_tasks)
            .mapInArrow(contract_partition, "node bigint, other bigint")
            .distinct()
        )
        undirected = edges.union(edges.select("other", "node"))
        if (
            undirected.groupBy("node")
            .agg(F.expr("min(other) < node AND count(*) > 1 AS open"))
            .filter("open")
            .isEmpty()
        ):
            return edges.toDF("node", "root")
        large_star = (
            _with_min_neighbor(undirected)
            .filter("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = _with_min_neighbor(materialize(large_star.distinct()))
        edges = (
            small_star.selectExpr("explode(array(node, other)) AS member", "lowest")
            .distinct()
            .toDF("node", "other")
        )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add a `lowest` column with the minimum of `node` and all its neighbors."""
    return lookup_join(
        edges,
        edges.groupBy("node").agg(F.expr("least(node, min(other)) AS lowest")),
        "node",
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with an edge from every other node to its smallest node."""
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "other": nodes[root[is_child]]})
