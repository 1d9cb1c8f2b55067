"""Lake statistics by table, monthly partition and table version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions import columns, literal, month_label
from creditloom.operators.frames import union_all
from creditloom.session import create_small_df
from creditloom.sources.inputs import Events
from creditloom.sources.schemas import TOPICS, Topic
from creditloom.sources.workspace import Workspace

# Relative standard deviation of approximate distinct counts.
APPROX_DISTINCT_RSD = 0.01


def register_raw_views(events: Events) -> Events:
    """Register each topic as the temporary view `raw_<topic>`, for ad-hoc SQL."""
    for df, topic in events.with_topics():
        df.createOrReplaceTempView(f"raw_{topic.name}")
    return events


def table_stats(workspace: Workspace, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Return each lake table's version, columns and row count, plus its topic's quarantined line count."""
    stats = []
    for topic in topics:
        lake = workspace.lake(topic)
        quarantine = workspace.rejected_lines(topic)
        stats.append(
            (
                topic.name,
                lake.version,
                lake.read().columns,
                lake.count(),
                quarantine.count(),
            )
        )
    schema = "topic string, table_version int, column_names array<string>, row_count bigint, rejected_lines bigint"
    return create_small_df(workspace.spark, stats, schema)


def profile_monthly_partitions(events: Events) -> DataFrame:
    """Compute row, event, replay and customer counts and the time range for each monthly partition."""
    aggregations = columns(
        row_count="count(*)",
        distinct_events="count(DISTINCT event_id)",
        replayed_rows="count(*) - count(DISTINCT event_id)",
        customers="count(DISTINCT customer_id)",
        null_customer_rows="count_if(customer_id IS NULL)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    df = _union_topics(events, "year", "month", "event_id", "customer_id", "ts")
    return df.groupBy("topic", "year", "month").agg(*aggregations)


def estimate_active_customers(events: Events) -> DataFrame:
    """Estimate distinct customers by topic and month, with 'all' totals. Only sketches are shuffled."""
    activity_df = _union_topics(
        events, "trunc(date(ts), 'month') AS month", "customer_id"
    )
    totals = columns(
        row_count="count(*)",
        approx_customers=f"approx_count_distinct(customer_id, {APPROX_DISTINCT_RSD}D)",
    )
    labels = columns(
        topic="coalesce(topic, 'all')", month=f"coalesce({month_label('month')}, 'all')"
    )
    return (
        activity_df.cube("topic", "month")
        .agg(*totals)
        .select(*labels, "row_count", "approx_customers")
    )


def version_history(workspace: Workspace) -> DataFrame:
    """Return each lake table's row count, customer count and latest event time as of every version.

    A compaction adds no rows. An era is the range of versions from one compaction to the next. Within an era,
    each version adds one load to those of the previous version, and a customer is counted from the first
    version they appear in. Only the last snapshot of each era therefore needs to be read.
    """
    version_rows, snapshots = [], []
    for topic in TOPICS:
        table = workspace.lake(topic)
        era = 0
        last_version_by_era = {0: None}
        for commit in table.history():
            era = commit.version if len(commit.loads) == 1 else era
            last_version_by_era[era] = commit.version
            version_rows.append((topic.name, era, commit.version, commit.note))
        for era, last_version in last_version_by_era.items():
            key_cols = columns(topic=literal(topic.name), era=literal(era))
            snapshots.append(
                table.read_versioned(last_version).select(
                    *key_cols, "table_version", "customer_id", "ts"
                )
            )

    first_version = "min(table_version) OVER (PARTITION BY topic, era, customer_id)"
    increments_df = (
        union_all(snapshots)
        .groupBy("topic", "era", "table_version", "customer_id")
        .agg(*columns(written="count(*)", newest="max(ts)"))
        .selectExpr(
            "*",
            f"customer_id IS NOT NULL AND table_version = {first_version} AS is_new",
        )
        .groupBy("topic", "table_version")
        .agg(
            *columns(
                written="sum(written)",
                newcomers="count_if(is_new)",
                newest="max(newest)",
            )
        )
    )
    versions_df = create_small_df(
        workspace.spark,
        version_rows,
        "topic string, era int, table_version int, note string",
    )
    running_window = "OVER (PARTITION BY topic, era ORDER BY table_version)"
    metrics = {
        "row_count": f"coalesce(sum(written) {running_window}, 0)",
        "customers": f"coalesce(sum(newcomers) {running_window}, 0)",
        "last_ts": f"max(newest) {running_window}",
    }
    rows_added_expr = "row_count - lag(row_count, 1, 0) OVER (PARTITION BY topic ORDER BY table_version) AS rows_added"
    history_df = versions_df.join(
        increments_df, ["topic", "table_version"], "left"
    ).select("*", *columns(metrics))
    return history_df.selectExpr(
        "topic", "table_version", "note", rows_added_expr, *metrics
    )


def _union_topics(events: Events, *expressions: str) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(topic.name)} AS topic", *expressions)
        for df, topic in events.with_topics()
    )
