"""Lake jobs that read from a data directory. Jobs that write tables use a new scratch workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.lake import conformance, lines, loading, profile
from creditloom.operators.frames import union_all
from creditloom.session import run_in_parallel
from creditloom.sources.inputs import read_events, read_input
from creditloom.sources.schemas import APPLICATIONS, REPAYMENTS, TOPICS
from creditloom.sources.workspace import Workspace


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that fail schema validation and return them with their rejection reason."""
    raw_df = read_input(spark, data_dir, "topic_lines")
    rejected_df = union_all(
        lines.rejected(lines.validate_lines(raw_df, topic)) for topic in TOPICS
    )
    return (
        Workspace.scratch(spark).table("quarantine/review").replace(rejected_df).read()
    )


def cast_application_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse application lines from legacy or non-conforming producers, keeping every readable field."""
    return lines.parse_lines_permissive(
        read_input(spark, data_dir, "topic_lines"), APPLICATIONS
    )


def event_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the event tables into valid and quarantined rows, and return the quarantined events."""
    workspace = Workspace.scratch(spark)
    conformance.append_or_quarantine_events(workspace, read_events(spark, data_dir))
    return conformance.read_quarantined_events(workspace)


def lake_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event tables partitioned by year and month, and profile each partition."""
    workspace = Workspace.scratch(spark)
    inputs = read_events(spark, data_dir).with_topics()
    run_in_parallel(
        spark,
        (partial(loading.append_events, workspace, topic, df) for df, topic in inputs),
    )
    stats_df = profile.profile_monthly_partitions(
        profile.register_raw_views(workspace.lake_events())
    )
    return stats_df.select(
        "topic",
        "year",
        "month",
        "row_count",
        "replayed_rows",
        "customers",
        "null_customer_rows",
    )


def lake_upsert_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming repayments into the stored ones, so that a redelivered event replaces its existing row."""
    target = loading.get_current_events_table(Workspace.scratch(spark), REPAYMENTS)
    existing_df = loading.with_partition_columns(
        read_input(spark, data_dir, "repayments").distinct()
    )
    incoming_df = lines.parse_valid_events(
        read_input(spark, data_dir, "topic_lines"), REPAYMENTS
    )
    _, latest_df = run_in_parallel(
        spark,
        [
            lambda: target.replace(existing_df),
            lambda: loading.get_latest_events(incoming_df, REPAYMENTS),
        ],
    )
    actions_df = loading.merge_events(target, latest_df)
    merged_df = target.read().join(actions_df, "event_id", "left")
    return merged_df.selectExpr(
        *REPAYMENTS.columns, "coalesce(action, 'kept') AS action"
    )


def lake_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each topic one delivery quarter at a time, and return statistics for every table version."""
    workspace = Workspace.scratch(spark)
    raw_df = read_input(spark, data_dir, "topic_lines")
    run_in_parallel(
        spark,
        (
            partial(loading.load_by_quarter, workspace, topic, raw_df)
            for topic in TOPICS
        ),
    )
    return profile.version_history(workspace).withColumnRenamed(
        "note", "delivery_quarter"
    )


def lake_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers by topic and month, cheaply enough to monitor a very large lake."""
    return profile.estimate_active_customers(read_events(spark, data_dir))
