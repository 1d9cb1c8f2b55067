"""Training data preparation jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.groups import build_master_table
from creditloom.preparation import classes, matrix, splits
from creditloom.preparation.matrix import LABEL
from creditloom.preparation.splits import IS_TEST, IS_TRAIN
from creditloom.session import materialize
from creditloom.sources.inputs import read_input
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.queries import mart_portfolio


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputed matrix of the 18 leakage-free features used for training and scoring."""
    return matrix.build_model_matrix(mart_portfolio(spark, data_dir))


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per model feature before and after imputation."""
    return matrix.count_feature_nulls(
        build_master_table(mart_portfolio(spark, data_dir))
    )


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each feature for target leakage to decide which ones to exclude from the model."""
    return matrix.screen_target_leakage(
        build_master_table(mart_portfolio(spark, data_dir))
    )


def impute_behavioral_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the signal events, before the mart's default values mask them."""
    return matrix.impute_signals(read_input(spark, data_dir, "behavioral_signals"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of each class, so the train and test sets have the same delinquency rate."""
    df = (
        model_matrix(spark, data_dir).filter("is_complete").select("customer_id", LABEL)
    )
    return splits.stratified_split(df)


def time_aware_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the most recent 20% of borrowers for out-of-time evaluation."""
    df = matrix.build_model_matrix(
        mart_portfolio(spark, data_dir), ["origination_date"]
    ).filter("is_complete")
    return splits.time_aware_split(df.select("customer_id", LABEL, "origination_date"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution and class weight at each preparation stage."""
    return classes.class_balance(
        materialize(build_master_table(mart_portfolio(spark, data_dir)))
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 200 borrowers from the out-of-time test set for prediction explanations."""
    return splits.explanation_sample(
        _load_time_split(spark, data_dir)
        .filter(IS_TEST)
        .select("customer_id", LABEL, "features")
    )


def _load_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_mart_by_time(mart_portfolio(spark, data_dir))
