"""Feature jobs over a data directory. Jobs that write tables use a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import statistics
from creditloom.features.groups import (
    ACQUISITION,
    BEHAVIORAL,
    RISK,
    build_master_table,
    list_registered_features,
)
from creditloom.features.history import (
    compute_point_in_time_features,
    deduplicate_signals_with_known_at,
)
from creditloom.features.keyed import KeyedFeatures
from creditloom.session import materialize
from creditloom.sources.inputs import read_input
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.queries import mart_portfolio


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's credit and repayment features."""
    return RISK.build(mart_portfolio(spark, data_dir))


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's balance and cash-flow features, including the stress score."""
    return BEHAVIORAL.build(mart_portfolio(spark, data_dir))


def acquisition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's channel, product and demographic features."""
    return ACQUISITION.build(mart_portfolio(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features as of the start of each request's day, without leaking later data."""
    signals, arrivals = (
        read_input(spark, data_dir, name)
        for name in ("behavioral_signals", "signal_arrivals")
    )
    return compute_point_in_time_features(
        read_input(spark, data_dir, "feature_requests"),
        deduplicate_signals_with_known_at(signals, arrivals),
    )


def master_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each master table feature and the label."""
    return statistics.describe(
        build_master_table(mart_portfolio(spark, data_dir)), decimals=2
    )
