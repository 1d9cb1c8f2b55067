"""Portfolio report queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.reports import arrears, early_warning, findings, policy, segments
from creditloom.sources.inputs import read_input
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.queries import dim_customers, mart_portfolio


def segment_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer count, delinquency, return, lifetime value and lending recommendation per risk grade."""
    return findings.grade_report(mart_portfolio(spark, data_dir))


def channel_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition channels by cost, approval turnaround, delinquency and return."""
    return findings.channel_report(mart_portfolio(spark, data_dir))


def cohort_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delinquency and return for the four monitored origination quarters."""
    return findings.cohort_report(mart_portfolio(spark, data_dir))


def portfolio_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grade, channel and cohort reports from a single mart snapshot and return their union."""
    workspace = Workspace.scratch(spark)
    workspace.mart().replace(mart_portfolio(spark, data_dir))
    return findings.union_reports(findings.publish_findings(workspace))


def cohort_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency vintage curves to compare origination cohorts at the same months on book."""
    return findings.compute_vintage_curves(
        dim_customers(spark, data_dir), read_input(spark, data_dir, "repayments")
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often loans in each days-past-due bucket cure, stay or worsen the next month."""
    return arrears.compute_roll_rates(read_input(spark, data_dir, "repayments"))


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full portfolio with one that excludes grades D and E and tenures under 12 months."""
    return policy.compare_to_baseline(mart_portfolio(spark, data_dir))


def policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each portfolio metric from excluding grades D and E and short-tenure loans."""
    return policy.compute_policy_impact(policy_what_if(spark, data_dir))


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 30 combinations of grade and tenure restrictions to support policy selection."""
    return policy.sweep_policies(mart_portfolio(spark, data_dir))


def product_tenure_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profitability by product and tenure band."""
    return segments.compute_product_tenure_profitability(
        mart_portfolio(spark, data_dir)
    )


def value_destroying_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all grade, product, channel and tenure band segments with a negative risk-adjusted return."""
    return segments.find_unprofitable_segments(mart_portfolio(spark, data_dir))


def early_warning_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers flagged for low cash flow or balance volatility, marking those not yet delinquent."""
    return early_warning.get_flagged_customers(mart_portfolio(spark, data_dir))


def early_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether the warning flags precede a delinquent payment by 60 to 90 days."""
    signals, repayments = (
        read_input(spark, data_dir, name)
        for name in ("behavioral_signals", "repayments")
    )
    return early_warning.backtest_flags(signals, repayments)
