"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.groups import build_master_table
from creditloom.features.queries import behavioral_features, risk_features
from creditloom.preparation.matrix import MODEL_FEATURES
from creditloom.preparation.splits import IS_TEST, time_aware_split
from creditloom.quality import checks, drift, gate
from creditloom.session import materialize
from creditloom.sources.inputs import read_input
from creditloom.warehouse.queries import mart_portfolio


def quality_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven null, range and label checks on the risk features and report violations per check."""
    return checks.check_risk(risk_features(spark, data_dir))


def quality_behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight null and range checks on the behavioural features and report violations per check."""
    return checks.check_behavioral(behavioral_features(spark, data_dir))


def quality_master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six schema, uniqueness, size and drift checks on the master table."""
    return checks.check_master(
        materialize(build_master_table(mart_portfolio(spark, data_dir)))
    )


def quality_failing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and values that fail each row-level check, for remediation."""
    return checks.find_failing_customers(
        build_master_table(mart_portfolio(spark, data_dir))
    )


def income_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median applicant income to detect drift that the overall median hides."""
    return drift.income_by_month(read_input(spark, data_dir, "loan_applications"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model feature drift, including nulls, between earlier borrowers and the most recent 20%."""
    customers = build_master_table(
        mart_portfolio(spark, data_dir), ["origination_date"]
    )
    split_df = time_aware_split(customers.select("origination_date", *MODEL_FEATURES))
    return drift.compute_psi(
        split_df.selectExpr("*", f"{IS_TEST} AS is_later"), MODEL_FEATURES
    )
