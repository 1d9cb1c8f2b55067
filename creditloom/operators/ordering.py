"""Row numbers and running totals for data too large to sort in a single task.

A window function processes each window partition in one task. These operators instead range-partition
by the sort order, process each partition independently and offset it by the totals of the preceding ones.
Spark samples to find the range bounds, so the partitions are materialized before they are read twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.session import materialize


def with_row_index(
    df: DataFrame, order_cols: Sequence[str | Column], index_col: str
) -> DataFrame:
    """Materialize `df` and add a zero-based row index. `order_cols` must define an order with no ties."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    ranges_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _id"
        )
    )
    partition_stats = (
        ranges_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return ranges_df.selectExpr(
        *df.columns, f"_id + array({offsets_sql})[_range] AS {index_col}"
    )


def with_running_totals(
    df: DataFrame, group_col: str, order_col: str | Column, measures: Sequence[str]
) -> DataFrame:
    """Add per-group `running_<measure>` (including the current row) and `total_<measure>` columns."""
    partitioned_df = df.repartitionByRange(group_col, order_col)
    ranges_df = materialize(
        partitioned_df.selectExpr(
            "*", f"struct(spark_partition_id() AS no, {group_col} AS owner) AS _range"
        )
    )

    group_window = Window.partitionBy("_range.owner")
    preceding_window = group_window.orderBy("_range.no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals_df = ranges_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = range_totals_df.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges_df.join(offsets_df, "_range").select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )
