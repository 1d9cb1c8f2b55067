"""Schema conformance checks for events that were loaded without validation."""

from functools import partial

from pyspark.sql import DataFrame

from creditloom.functions import literal, names_where, one_of
from creditloom.lake.loading import append_events
from creditloom.operators.frames import union_all
from creditloom.session import run_in_parallel
from creditloom.sources.inputs import Events
from creditloom.sources.schemas import TOPICS, Topic
from creditloom.sources.table import BatchId
from creditloom.sources.workspace import Workspace


def conforming(events: DataFrame, topic: Topic) -> DataFrame:
    """Return the rows with no nulls and no values outside a column's allowed set."""
    return events.filter(f"NOT {_has_violation(topic)}")


def violating(events: DataFrame, topic: Topic) -> DataFrame:
    """Return the invalid rows with a `violations` array of 'null:<column>' and 'domain:<column>' entries."""
    return events.filter(_has_violation(topic)).selectExpr(
        "*", f"{names_where(_violation_exprs(topic))} AS violations"
    )


def append_or_quarantine_events(
    workspace: Workspace, events: Events, batch: BatchId | None = None
) -> None:
    """Append valid rows to the lake and invalid rows to the quarantine."""
    valid_events = events.map(conforming).with_topics()
    writes = [
        partial(append_events, workspace, topic, df, batch)
        for df, topic in valid_events
    ]
    run_in_parallel(
        workspace.spark, [*writes, partial(set_aside, workspace, events, batch)]
    )


def set_aside(
    workspace: Workspace, events: Events, batch: BatchId | None = None
) -> None:
    """Append invalid rows to the quarantine."""
    invalid_events = events.map(violating).with_topics()
    writes = (
        partial(workspace.rejected_events(topic).append, df, batch)
        for df, topic in invalid_events
    )
    run_in_parallel(workspace.spark, writes)


def read_quarantined_events(workspace: Workspace) -> DataFrame:
    """Return one row per quarantined event, with its number of copies in the quarantine."""
    quarantined_df = union_all(
        workspace.rejected_events(topic)
        .read()
        .selectExpr(f"{literal(topic.name)} AS topic", "event_id", "violations")
        for topic in TOPICS
    )
    counts_df = quarantined_df.groupBy("topic", "event_id", "violations").count()
    return counts_df.selectExpr("topic", "event_id", "count AS copies", "violations")


def _violation_exprs(topic: Topic) -> dict[str, str]:
    null_checks = {f"null:{name}": f"{name} IS NULL" for name in topic.columns}
    return null_checks | {
        f"domain:{name}": f"NOT {one_of(name, values)}"
        for name, values in topic.allowed.items()
    }


def _has_violation(topic: Topic) -> str:
    return f"({' OR '.join(_violation_exprs(topic).values())})"
