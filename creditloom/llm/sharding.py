"""K-d tree sharding in Spark SQL: groups similar documents into shards of nearly equal byte size.

Each node is split along its widest dimension at the exact weighted median, computed with a distributed
sort. All nodes on a level are split at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditloom.functions import columns, literal, random_ticket, random_unit
from creditloom.llm.corpus import record, flatten_row_struct
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import with_running_totals
from creditloom.session import materialize

MAX_SHARDS = 1_000_000
# Groups larger than this fraction of a shard may be split to avoid skew.
WHOLE_GROUP_SHARE = 0.25


def assign_shards(
    docs: DataFrame,
    size_expr: str,
    dimensions: Sequence[str],
    group_expr: str,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` and `slot` to each row of `docs`. Slots are contiguous per shard and randomly ordered.

    Specify either the number of `shards` or the `target_bytes` per shard. A node with an odd number of leaves is
    split in proportion to the leaves on each side. `size_expr`, `dimensions` and `group_expr` are SQL expressions
    over `docs`, which must have a doc_id column.

    A dimension's width is its range within the node divided by its global range. Non-numeric dimensions are
    hashed, so equal values stay adjacent; nulls and infinities sort first. Rows in the same group are treated as
    one point at their minimum coordinates, and share a shard unless they exceed WHOLE_GROUP_SHARE of a shard's size.
    Ties are broken by the group hash. Duplicate rows and null ids get their own slots, and a null or negative
    size counts as 0. Small inputs may leave shards empty. Existing `shard` and `slot` columns are replaced.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "need at least one dimension, and either shards or target_bytes"
        )
    axes = range(len(dimensions))
    rows = materialize(
        docs.selectExpr(
            "struct(*) AS row",
            f"greatest(bigint({size_expr}), 0) AS weight",
            f"xxhash64({group_expr}) AS group",
            f"array({', '.join(_coordinate(docs, dimension) for dimension in dimensions)}) AS own",
            f"{record(ticket=random_ticket('doc_id', 'slot'), id='monotonically_increasing_id()')} AS order",
        )
    )
    total_bytes, *global_ranges = rows.selectExpr(
        "coalesce(sum(weight), 0)", *(_extent("own", axis) for axis in axes)
    ).first()
    if shards is None:
        shards = max(-(-total_bytes // target_bytes), 1)
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"need 1 to {MAX_SHARDS:,} shards")

    min_coordinates = f"array({', '.join(f'min(own[{axis}])' for axis in axes)})"
    groups = rows.groupBy("group").agg(
        *columns(point=min_coordinates, group_weight="sum(weight)")
    )
    key_expr = f"struct(group, IF(group_weight > {literal(WHOLE_GROUP_SHARE * total_bytes / shards)}, order, NULL)) AS key"
    keyed_rows = materialize(
        lookup_join(rows, groups, "group").selectExpr(
            "row", "order", "weight", "point", key_expr
        )
    )
    points = keyed_rows.groupBy("key", "point").agg(F.sum("weight").alias("weight"))
    points = materialize(points.selectExpr("*", "0 AS shard", f"{shards} AS leaves"))
    for _ in range((shards - 1).bit_length()):
        points = materialize(_split_nodes(points, global_ranges))

    with_shard = lookup_join(
        keyed_rows, points.select("key", "shard"), "key"
    ).selectExpr("row", "shard", "order", "1 AS rows")
    with_slot = with_running_totals(with_shard, "shard", "order", ["rows"]).selectExpr(
        "row", "shard", "running_rows - 1 AS slot"
    )
    return flatten_row_struct(with_slot, ["shard", "slot"])


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write each shard as Parquet to `output_dir/shard=N`. Reading its files in name order yields rows in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _split_nodes(points: DataFrame, global_ranges: Sequence[float | None]) -> DataFrame:
    """Split every node on the current level. A node is identified by its first `shard` and its number of `leaves`."""
    width_exprs = (
        f"coalesce({_extent('point', axis)} / {literal(extent or 1.0)}, 0)"
        for axis, extent in enumerate(global_ranges)
    )
    widths = points.groupBy("shard").agg(
        *columns(widths=f"array({', '.join(width_exprs)})")
    )
    split_axes = widths.selectExpr(
        "shard", "int(array_position(widths, array_max(widths))) - 1 AS axis"
    )
    with_sort_key = points.join(F.broadcast(split_axes), "shard").selectExpr(
        "* EXCEPT (key)", "struct(point[axis], key) AS place"
    )
    in_right_child = "leaves > 1 AND (running_weight - weight / 2) * leaves > double(total_weight) * (leaves DIV 2)"
    return with_running_totals(with_sort_key, "shard", "place", ["weight"]).selectExpr(
        "place.key",
        "point",
        "weight",
        f"int(IF({in_right_child}, shard + leaves DIV 2, shard)) AS shard",
        f"int(IF({in_right_child}, leaves - leaves DIV 2, greatest(leaves DIV 2, 1))) AS leaves",
    )


def _coordinate(docs: DataFrame, dimension: str) -> str:
    if isinstance(docs.selectExpr(dimension).schema[0].dataType, NumericType):
        return (
            f"IF(abs(double({dimension})) < double('inf'), double({dimension}), NULL)"
        )
    return f"IF(({dimension}) IS NULL, NULL, {random_unit(dimension, 'dimension')})"


def _extent(coordinates: str, axis: int) -> str:
    return f"(max({coordinates}[{axis}]) - min({coordinates}[{axis}]))"
