"""Feature groups hash-partitioned by customer id, so looking up an id reads one partition per group."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from creditloom.features.groups import GROUPS, FeatureGroup, resolve_groups
from creditloom.features.store import ALL_GROUPS, FeatureStore
from creditloom.functions import columns, literal, one_of
from creditloom.operators.frames import union_all
from creditloom.session import run_in_parallel
from creditloom.sources.table import Table
from creditloom.sources.workspace import Workspace

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000


class KeyedFeatures:
    """A serving copy of a workspace's feature groups. Each version's commit note records its partition count."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def publish(self) -> "KeyedFeatures":
        """Overwrite the serving copy with the stored groups' registered features, skipping null customer ids."""
        run_in_parallel(
            self.workspace.spark,
            (partial(self._publish, group) for group in GROUPS.values()),
        )
        return self

    def read(self, group_names: Iterable[str] = ALL_GROUPS) -> DataFrame:
        """Return feature_group, customer_id, store_part, sorted feature_names and the matching feature_values."""
        return union_all(
            _to_feature_arrays(self._table(group).read(), group)
            for group in resolve_groups(group_names)
        )

    def lookup(
        self, group_names: Iterable[str], customer_ids: Sequence[str]
    ) -> DataFrame:
        """Return the rows of `read` for `customer_ids`, using partition pruning. Unknown ids are omitted."""
        group_dfs = []
        for group in resolve_groups(group_names):
            table = self._table(group)
            commit = table.commit()
            df, num_partitions = (
                table.read(commit.version),
                json.loads(commit.note)["parts"],
            )
            partitions_sql = ", ".join(
                _partition_expr(literal(customer_id), num_partitions)
                for customer_id in customer_ids
                if customer_id is not None
            )
            matched_df = df.filter(
                f"store_part IN ({partitions_sql or 'NULL'})"
            ).filter(one_of("customer_id", customer_ids))
            group_dfs.append(_to_feature_arrays(matched_df, group))
        return union_all(group_dfs)

    def _table(self, group: FeatureGroup) -> Table:
        return self.workspace.table(
            f"features/keyed/{group.name}", partition_by=["store_part"]
        )

    def _publish(self, group: FeatureGroup) -> None:
        df = (
            FeatureStore(self.workspace)
            .read(group.name)
            .filter("customer_id IS NOT NULL")
        )
        num_partitions = max(math.ceil(df.count() / ROWS_PER_PARTITION), MIN_PARTITIONS)
        serving_df = df.selectExpr(
            "customer_id",
            *group.features,
            f"{_partition_expr('customer_id', num_partitions)} AS store_part",
        )
        self._table(group).replace(
            serving_df, note=json.dumps({"parts": num_partitions})
        )


def _partition_expr(key_expr: str, num_partitions: int) -> str:
    return f"string(pmod(xxhash64({key_expr}), {num_partitions}))"


def _to_feature_arrays(df: DataFrame, group: FeatureGroup) -> DataFrame:
    names = sorted(group.features)
    array_cols = columns(
        feature_names=literal(names),
        feature_values=f"array({', '.join(map('double({})'.format, names))})",
    )
    return df.select(
        *columns(feature_group=literal(group.name)),
        "customer_id",
        "store_part",
        *array_cols,
    )
