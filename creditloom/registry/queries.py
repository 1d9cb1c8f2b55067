"""Model registry queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.registry import cards
from creditloom.sources.inputs import read_input
from creditloom.sources.workspace import Workspace


def registry_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flattened model cards with serving status and any leakage features used in training."""
    return cards.flatten_cards(read_input(spark, data_dir, "model_cards"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered models on logged predictions and flag the best per name that passes the AUC gate."""
    return cards.build_leaderboard(
        read_input(spark, data_dir, "model_cards"),
        read_input(spark, data_dir, "model_scores"),
    )
