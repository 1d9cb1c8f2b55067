"""Streaming jobs over a data directory. Each processes all available data in a new workspace and returns its output."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.lake.profile import profile_monthly_partitions
from creditloom.scoring.queries import champion_batch_scores
from creditloom.session import run_in_parallel, create_small_df
from creditloom.sources.inputs import Events, input_path, read_input
from creditloom.sources.schemas import APPLICATIONS, REPAYMENTS, SIGNALS, TOPICS, Topic
from creditloom.sources.streams import replay_input, stream_input
from creditloom.sources.workspace import Workspace
from creditloom.streaming import jobs
from creditloom.streaming.ingestion import ingest_lines, ingest, make_table_line_source

FIRST_RUN_CUTOFF = date(2026, 1, 1)


def ingest_topics_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three topics into typed lake tables, quarantine rejected lines and profile the monthly partitions."""
    workspace = Workspace.scratch(spark)
    ingest(workspace, make_table_line_source(data_dir))
    partition_stats = profile_monthly_partitions(workspace.lake_events())
    return partition_stats.select(
        "topic", "year", "month", "row_count", "distinct_events", "first_ts", "last_ts"
    )


def ingest_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loan application topic and return its lake table."""
    return _ingest_topic(spark, data_dir, APPLICATIONS)


def ingest_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the repayment topic and return its lake table."""
    return _ingest_topic(spark, data_dir, REPAYMENTS)


def ingest_behavioral_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the behavioural signal topic and return its lake table."""
    return _ingest_topic(spark, data_dir, SIGNALS)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake over three runs, ingesting each line exactly once, and report row counts per run.

    The first run ingests the lines delivered before FIRST_RUN_CUTOFF, the second ingests the rest, and the
    third confirms that nothing is left.
    """
    workspace = Workspace.scratch(spark)
    landing_dir = workspace.path("inbox")
    lines = read_input(spark, data_dir, "topic_lines")
    is_before_cutoff = lines.delivery_date < FIRST_RUN_CUTOFF
    report, previous_counts = [], {}
    for run_no, new_lines in enumerate(
        (lines.filter(is_before_cutoff), lines.filter(~is_before_cutoff), None), start=1
    ):
        if new_lines is not None:
            new_lines.write.parquet(
                input_path(landing_dir, "topic_lines"), mode="append"
            )
        for topic, stats in ingest(
            workspace, make_table_line_source(landing_dir)
        ).items():
            rows_added = stats.row_count - previous_counts.get(topic, 0)
            report.append(
                (run_no, topic, rows_added, stats.row_count, stats.rejected_lines)
            )
            previous_counts[topic] = stats.row_count
    schema = "run_no int, topic string, rows_added bigint, rows_total bigint, rejected_total bigint"
    return create_small_df(spark, report, schema)


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the portfolio mart from the three event streams."""
    streams = Events(
        *run_in_parallel(
            spark,
            (partial(replay_input, spark, data_dir, topic.name) for topic in TOPICS),
        )
    )
    return jobs.maintain_mart(Workspace.scratch(spark), streams).read()


def stream_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming behavioural signal that shows low cash flow or a volatility spike."""
    return jobs.emit_alerts(
        Workspace.scratch(spark), stream_input(spark, data_dir, SIGNALS.name)
    ).read()


def stream_deduplicate_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a repayment stream that contains retried and replayed events."""
    return jobs.deduplicate_repayments(
        Workspace.scratch(spark), replay_input(spark, data_dir, REPAYMENTS.name)
    ).read()


def stream_monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections by month and days-past-due bucket, updating past months as late events arrive."""
    return jobs.maintain_collections(
        Workspace.scratch(spark), replay_input(spark, data_dir, REPAYMENTS.name)
    ).read()


def stream_first_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's first payment more than 30 days late and their maximum days past due."""
    return jobs.track_first_delinquency(
        Workspace.scratch(spark), replay_input(spark, data_dir, REPAYMENTS.name)
    ).read()


def stream_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's eight behavioural features directly from the signal stream."""
    return jobs.maintain_online_store(
        Workspace.scratch(spark), replay_input(spark, data_dir, SIGNALS.name)
    ).read()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests from the champion model's scores, precomputed once per customer."""
    workspace = Workspace.scratch(spark)
    scores = jobs.store_scores(workspace, champion_batch_scores(spark, data_dir))
    return jobs.serve_score_requests(
        workspace, stream_input(spark, data_dir, "feature_requests"), scores
    ).read()


def _ingest_topic(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    workspace = Workspace.scratch(spark)
    ingest_lines(workspace, stream_input(spark, data_dir, "topic_lines"), [topic])
    return workspace.lake(topic).read()
