"""Stratified and time-based train/test splits of customers. Both return materialized DataFrames."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import SEED, iso_date, literal, random_ticket
from creditloom.operators.ordering import with_row_index
from creditloom.operators.sampling import draw_sample
from creditloom.preparation.classes import TEST_FRACTION, ClassCounts
from creditloom.preparation.matrix import (
    LABEL,
    select_complete_rows,
    build_model_matrix,
)
from creditloom.session import materialize

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
EXPLANATION_SAMPLE_SIZE = 200


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign exactly `test_fraction` of each class to the test set.

    Rows are selected in a pseudo-random order that depends only on the customer IDs and `seed`.
    """
    indexed_df = with_row_index(
        df,
        [LABEL, F.expr(random_ticket("customer_id", "split", seed)), "customer_id"],
        "place",
    )
    counts = ClassCounts.of(indexed_df)
    _, test_counts = counts.split(test_fraction)
    is_test = f"place < IF({LABEL} = 0, {test_counts.negatives}, {counts.negatives + test_counts.positives})"
    return indexed_df.selectExpr(
        *df.columns, f"IF({is_test}, 'test', 'train') AS split"
    )


def time_aware_split(df: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Hold out the latest borrowers by `origination_date`, up to `test_fraction` of those with a valid date.

    The cutoff is computed from daily counts, so only distinct dates are sorted rather than all customers.
    """
    originated_on_expr = f"{iso_date('origination_date')} AS originated_on"
    dated_df = materialize(
        df.selectExpr("*", originated_on_expr).drop("origination_date")
    )
    train_fraction = 1 - Fraction(str(test_fraction))
    running_count = "sum(count) OVER (ORDER BY originated_on)"
    total_count = "sum(count) OVER ()"
    daily_counts_df = (
        dated_df.filter("originated_on IS NOT NULL").groupBy("originated_on").count()
    )
    reaches_train_size = f"{train_fraction.denominator} * {running_count} >= {train_fraction.numerator} * {total_count} AS is_enough"
    cutoff = (
        daily_counts_df.selectExpr(
            "unix_date(originated_on) AS day", reaches_train_size
        )
        .filter("is_enough")
        .agg(F.min("day"))
        .first()[0]
    )
    with_cutoff_df = dated_df.selectExpr(
        "*", f"date_from_unix_date({literal(cutoff)}) AS cutoff_date"
    )
    return with_cutoff_df.selectExpr(
        "*", "IF(originated_on > cutoff_date, 'test', 'train') AS split"
    )


def split_mart_by_time(mart_df: DataFrame) -> DataFrame:
    """Build feature vectors for the mart's customers with complete features and apply `time_aware_split`."""
    return time_aware_split(
        select_complete_rows(build_model_matrix(mart_df, ["origination_date"]))
    )


def explanation_sample(
    test_df: DataFrame, sample_size: int = EXPLANATION_SAMPLE_SIZE
) -> DataFrame:
    """Draw a deterministic, uniform sample of customers, numbered by `sample_no`."""
    return draw_sample(test_df, "customer_id", sample_size, "explanations")
