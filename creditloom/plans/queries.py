"""Jobs that run entire layers on a data directory, each in a new workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import literal
from creditloom.lake.conformance import conforming, set_aside
from creditloom.lake.loading import append_events
from creditloom.operators.frames import union_all
from creditloom.plans import layers
from creditloom.plans.full_run import backfill_lake, run_all
from creditloom.session import run_in_parallel
from creditloom.sources.inputs import read_events, read_input
from creditloom.sources.workspace import Workspace
from creditloom.streaming.ingestion import make_table_line_source
from creditloom.training.experiment import TrainingRun
from creditloom.warehouse.tables import mart_portfolio


def events_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw topic lines into an empty lake, build the warehouse and return the portfolio summary."""
    return layers.run_data_layer(
        Workspace.scratch(spark), make_table_line_source(data_dir)
    )


def events_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest topic lines into a lake preloaded with all events and return the union of the three reports."""
    workspace = Workspace.scratch(spark)
    events_with_topics = read_events(spark, data_dir).with_topics()
    run_in_parallel(
        spark,
        (
            partial(append_events, workspace, topic, df)
            for df, topic in events_with_topics
        ),
    )
    reports = layers.run_reports(workspace, make_table_line_source(data_dir))
    combined_df = union_all(
        df.selectExpr(f"{literal(name)} AS report", "*") for name, df in reports.items()
    )
    segment_cols = ("risk_grade", "acquisition_channel", "channel", "cohort_quarter")
    metric_cols = (
        "customers",
        "delinquency_pct",
        "avg_return",
        "avg_clv",
        "avg_cac",
        "turnaround",
    )
    return combined_df.select(
        "report",
        "row_no",
        *segment_cols,
        *metric_cols,
        "assessment",
        "unit_economics",
        "trend",
    )


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from valid events, and publish the training matrix only if every check passes."""
    workspace = Workspace.scratch(spark)
    events = read_events(spark, data_dir)
    mart_df = mart_portfolio(events.map(conforming))
    run_in_parallel(
        spark,
        [
            lambda: workspace.mart().replace(mart_df),
            lambda: set_aside(workspace, events),
        ],
    )
    _, summary_df = layers.run_feature_layer(workspace)
    return summary_df
