"""Convert model log-odds to probabilities and predicted classes."""

from pyspark.sql import DataFrame

from creditloom.evaluation.metrics import CLASSIFICATION_THRESHOLD
from creditloom.functions import columns, literal


def probability(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"


def predicted(margin: str) -> str:
    return f"int({probability(margin)} > {literal(CLASSIFICATION_THRESHOLD)})"


def with_decision(scored_df: DataFrame) -> DataFrame:
    """Add the delinquency `probability` and `predicted` class, derived from the `margin` column."""
    return scored_df.select(
        "*", *columns(probability=probability("margin"), predicted=predicted("margin"))
    )
