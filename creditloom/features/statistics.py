"""Descriptive statistics for every feature table column except `customer_id`. Nulls are ignored."""

from pyspark.sql import DataFrame

from creditloom.features.groups import GROUPS
from creditloom.functions import columns, literal, lookup, rounded
from creditloom.operators.frames import unpivot_features, union_all
from creditloom.operators.quantiles import summarize
from creditloom.session import materialize, create_small_df

QUARTILES = [0.25, 0.5, 0.75]
FIVE_NUMBER_SUMMARY = {
    "min_value": "min_value",
    "p25": "quantiles[0]",
    "p50": "quantiles[1]",
    "p75": "quantiles[2]",
    "max_value": "max_value",
}
# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def describe(features: DataFrame, decimals: int) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for each feature."""
    summary_df = summarize(
        _unpivot_with_null_rows(materialize(features.drop("customer_id"))),
        "feature",
        QUARTILES,
    )
    stat_exprs = {
        "mean_value": "mean_value",
        "std_value": "std_value",
    } | FIVE_NUMBER_SUMMARY
    rounded_cols = columns(
        {name: rounded(expr, decimals) for name, expr in stat_exprs.items()}
    )
    return summary_df.select("feature", "n_values", *rounded_cols)


def describe_groups(features: DataFrame) -> DataFrame:
    """Run `describe` on registered features and add each feature's group name."""
    group_by_feature = {
        feature: name for name, group in GROUPS.items() for feature in group.features
    }
    summary_df = describe(features, decimals=3)
    return summary_df.select(
        "feature",
        *columns(feature_group=lookup("feature", group_by_feature)),
        *summary_df.columns[1:],
    )


def estimate_quartiles(features: DataFrame) -> DataFrame:
    """Compute each feature's exact count, min and max and approximate quartiles in a single pass."""
    agg_cols = columns(
        n_values="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        quantiles=f"percentile_approx(value, {literal(QUARTILES)}, {SKETCH_ACCURACY})",
    )
    summary_df = (
        _unpivot_with_null_rows(features.drop("customer_id"))
        .groupBy("feature")
        .agg(*agg_cols)
    )
    return summary_df.select("feature", "n_values", *columns(FIVE_NUMBER_SUMMARY))


def _unpivot_with_null_rows(features: DataFrame) -> DataFrame:
    """Unpivot to (feature, value) rows, adding a null row per feature so empty input still yields statistics."""
    names_df = create_small_df(
        features.sparkSession, ([name] for name in features.columns), "feature string"
    )
    return union_all([unpivot_features(features, features.columns), names_df])
