"""Warehouse jobs over a data directory. Jobs that write tables use a new workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.lake.lines import parse_valid_events
from creditloom.reports.findings import summarize_portfolio
from creditloom.session import run_in_parallel, materialize
from creditloom.sources.inputs import Events, read_events, read_input
from creditloom.sources.schemas import TOPICS, Topic
from creditloom.sources.workspace import Workspace
from creditloom.warehouse import build, tables


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan applications to one row per customer."""
    return tables.dim_customers(read_input(spark, data_dir, "loan_applications"))


def fact_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every repayment with its date, days-past-due bucket and shortfall."""
    return tables.fact_repayments(read_input(spark, data_dir, "repayments"))


def mart_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repayment record, behaviour, delinquency, risk-adjusted return and lifetime value."""
    return tables.mart_portfolio(read_events(spark, data_dir))


def mart_portfolio_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from deduplicated events, without multiplying repayment totals by the signal count."""
    return tables.build_deduplicated_mart(read_events(spark, data_dir))


def mart_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the repayments and signals excluded from the mart because their customer has no application."""
    return tables.find_orphan_events(read_events(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three warehouse tables and return summary metrics for the stored mart."""
    workspace = Workspace.scratch(spark)
    build.rebuild_warehouse(workspace, read_events(spark, data_dir))
    return summarize_portfolio(workspace.mart().read())


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, then upsert only the customers with new events in `topic_lines`."""
    existing_events = read_events(spark, data_dir)
    lines = read_input(spark, data_dir, "topic_lines")
    mart = Workspace.scratch(spark).mart()

    def parse_new_events(topic: Topic) -> DataFrame:
        return materialize(parse_valid_events(lines, topic).drop("line_id"))

    tasks = [
        lambda: mart.replace(tables.mart_portfolio(existing_events)),
        *(partial(parse_new_events, topic) for topic in TOPICS),
    ]
    new_events = Events(*run_in_parallel(spark, tasks)[1:])
    history = Events(
        *(
            old.unionByName(new)
            for old, new in zip(existing_events, new_events, strict=True)
        )
    )
    version = build.refresh_mart(mart, history, new_events)
    return build.read_mart_changes(mart, version)
