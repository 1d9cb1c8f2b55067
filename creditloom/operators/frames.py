"""Helpers for reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric feature columns into (`feature`, `value`) rows, preserving nulls."""
    cast_df = df.selectExpr(*keep, *(f"double({name}) AS {name}" for name in features))
    return cast_df.unpivot(list(keep), None, "feature", "value")
