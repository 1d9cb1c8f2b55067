"""Per-group ROC AUC, computed from rows with a non-null `score` and a `label` of 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import columns, literal

SMALL_GROUP_THRESHOLD = 500_000
# Number of quantiles used to approximate each class. Including the sketch error of 1 / SKETCH_ACCURACY,
# the CDF error is at most 0.0006 per class, which bounds the AUC error at 0.0012.
SKETCH_POINTS = 1000
SKETCH_ACCURACY = 10_000

COUNT_COLUMNS = ("positives", "negatives", "tp", "fp")
TIED_WINS_EXPR = "0.5D * positives * negatives AS wins"
AUC_EXPR = "try_divide(wins, double(positives) * negatives) AS auc"


def count_by_score(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Count positives and negatives per group and score, collapsing tied scores into one row."""
    count_cols = columns(
        positives="count_if(label = 1)", negatives="count_if(label = 0)"
    )
    return scores.groupBy(*group, "score").agg(*count_cols)


def exact_auc(
    scores: DataFrame,
    group: Sequence[str],
    threshold: float = 0.5,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute per-group `positives`, `negatives`, their counts above `threshold` (`tp`, `fp`) and `auc`.

    The AUC is the fraction of (positive, negative) pairs where the positive scores higher (`wins`), with
    ties counting half. It is null if either class is missing. Pairs are counted within range partitions
    and then across them, so no task holds a whole group. Range partitioning is skipped if the caller
    passes a `largest_group` size of at most SMALL_GROUP_THRESHOLD.
    """
    is_small = largest_group is not None and largest_group <= SMALL_GROUP_THRESHOLD
    is_flagged = f"score > {literal(threshold)}"
    counts_df = count_by_score(
        scores.repartition(*group) if is_small else scores, group
    ).selectExpr(
        "*",
        f"IF({is_flagged}, positives, 0) AS tp",
        f"IF({is_flagged}, negatives, 0) AS fp",
        TIED_WINS_EXPR,
    )
    order_col = "score"
    if not is_small:
        partitioned_df = counts_df.repartitionByRange(*group, "score").withColumn(
            "range_no", F.spark_partition_id()
        )
        counts_df = _merge_partial_counts(
            partitioned_df, [*group, "range_no"], "score", COUNT_COLUMNS
        )
        order_col = "range_no"
    return _merge_partial_counts(counts_df, group, order_col, COUNT_COLUMNS).selectExpr(
        *group, *COUNT_COLUMNS, AUC_EXPR
    )


def auc_by_position(
    df: DataFrame, scores: Column, label_col: str, row_count: int
) -> DataFrame:
    """Compute the exact `auc` for each `position` in an array of candidate scores, over `row_count` rows."""
    # With a non-outer explode, Spark would add an empty-array filter that evaluates `scores` a second time.
    exploded_df = df.select(
        F.col(label_col).alias("label"),
        F.posexplode_outer(scores).alias("position", "score"),
    )
    return exact_auc(exploded_df, ["position"], largest_group=row_count).select(
        "position", "auc"
    )


def approximate_auc(scores: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute exact `positives` and `negatives` and an approximate `auc` per group.

    Reads the input once without sorting it. The sketches bound the rank error, so the error bound
    holds for any score distribution.
    """
    probabilities = literal([(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)])
    sketches_df = scores.groupBy(*group, "label").agg(
        *columns(
            size="count(*)",
            points=f"percentile_approx(score, {probabilities}, {SKETCH_ACCURACY})",
        )
    )
    # Weight each point by its full class size so that the counts stay integers until the final division.
    points_df = sketches_df.repartition(*group).selectExpr(
        *group, "label", "size", "explode(points) AS score"
    )
    weight_cols = columns(
        positives="sum(size * label)", negatives="sum(size * (1 - label))"
    )
    counts_df = points_df.groupBy(*group, "score").agg(*weight_cols)
    count_cols = ("positives", "negatives")
    totals_df = _merge_partial_counts(
        counts_df.selectExpr("*", TIED_WINS_EXPR), group, "score", count_cols
    )
    return totals_df.selectExpr(
        *group,
        *(f"{name} DIV {SKETCH_POINTS} AS {name}" for name in count_cols),
        AUC_EXPR,
    )


def _merge_partial_counts(
    df: DataFrame, key_cols: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Merge partial counts of disjoint score ranges. Each positive also outranks all negatives in lower ranges."""
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {name: f"sum({name})" for name in count_cols}
    return (
        df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*key_cols)
        .agg(
            *columns(
                sum_exprs, wins="sum(wins + double(positives) * coalesce(beaten, 0))"
            )
        )
    )
