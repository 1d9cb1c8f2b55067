"""Load events into the lake: appends, raw line ingestion, quarterly backfills and upserts."""

from pyspark.sql import DataFrame

from creditloom.functions import columns, literal, month_text, quarter_label, year_text
from creditloom.lake.lines import select_valid_events, validate_lines, rejected
from creditloom.operators.joins import fits_broadcast, filter_by_keys
from creditloom.session import cached, collect_bounded, materialize
from creditloom.sources.schemas import Topic
from creditloom.sources.table import BatchId, Table
from creditloom.sources.workspace import MONTH_PARTITION_COLUMNS, Workspace

MAX_QUARTERS = 4 * 10_000


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add `year` and `month` derived from `ts`, so late-arriving events land in their event-time partition."""
    return events.select("*", *columns(year=year_text("ts"), month=month_text("ts")))


def append_events(
    workspace: Workspace,
    topic: Topic,
    events: DataFrame,
    batch: BatchId | None = None,
    note: str = "",
) -> None:
    """Append typed events to the topic's lake table as a single new version."""
    line_id_expr = (
        "line_id" if "line_id" in events.columns else "bigint(NULL) AS line_id"
    )
    workspace.lake(topic).append(
        with_partition_columns(events.selectExpr(line_id_expr, *topic.columns)),
        batch,
        note,
    )


def land_lines(
    workspace: Workspace, topic: Topic, lines: DataFrame, batch: BatchId | None = None
) -> None:
    """Append the topic's valid lines to the lake and its rejected lines to the quarantine.

    Each table tracks `batch` independently, so a retry after an interruption performs only the missing writes.
    """
    with cached(validate_lines(lines, topic)) as validated_df:
        # The first write populates the cache. Run in parallel, both writes would miss it and parse the lines.
        append_events(workspace, topic, select_valid_events(validated_df, topic), batch)
        workspace.rejected_lines(topic).append(rejected(validated_df), batch)


def load_by_quarter(workspace: Workspace, topic: Topic, lines: DataFrame) -> None:
    """Backfill a topic with one table version per delivery quarter, oldest first.

    Quarters already loaded by an earlier, interrupted backfill are skipped.
    """
    valid_df = select_valid_events(
        validate_lines(lines, topic), topic, keep=("delivery_date",)
    )
    quarter_expr = "4 * year(delivery_date) + quarter(delivery_date)"
    with cached(
        valid_df.select(
            "*", *columns(quarter_no=quarter_expr, label=quarter_label("delivery_date"))
        )
    ) as events:
        quarters = collect_bounded(
            events.select("quarter_no", "label").distinct(),
            MAX_QUARTERS,
            "delivery quarters",
        )
        for quarter_no, label in sorted(quarters):
            append_events(
                workspace,
                topic,
                events.filter(f"label = {literal(label)}"),
                BatchId("backfill", quarter_no),
                label,
            )


def get_current_events_table(workspace: Workspace, topic: Topic) -> Table:
    """Return the table that stores only the latest record for each of a topic's events."""
    return workspace.table(
        f"lake/current_{topic.name}",
        partition_by=MONTH_PARTITION_COLUMNS,
        key="event_id",
    )


def get_latest_events(events: DataFrame, topic: Topic) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row with the highest `line_id`, and materialize the result."""
    latest_expr = f"max_by(struct({', '.join(topic.columns)}), line_id)"
    return materialize(
        events.groupBy("event_id").agg(*columns(event=latest_expr)).select("event.*")
    )


def merge_events(target: Table, events: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_events` into `target` and return each event's `action`.

    The action is 'inserted', 'updated' or 'unchanged'. Only inserts and updates are written, in a single
    commit, so an interrupted merge is safe to retry.
    """
    row_expr = f"struct({', '.join(events.columns)})"
    event_ids = events.select("event_id")
    existing_df = target.read().selectExpr("event_id", f"{row_expr} AS old")
    if fits_broadcast(event_ids):
        existing_df = filter_by_keys(existing_df, event_ids, broadcast=True)
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> {row_expr} THEN 'unchanged' ELSE 'updated' END"
    changes_df = materialize(
        events.join(existing_df, "event_id", "left").selectExpr(
            *events.columns, f"{action} AS action"
        )
    )
    target.upsert(
        with_partition_columns(
            changes_df.filter("action <> 'unchanged'").drop("action")
        )
    )
    return changes_df.select("event_id", "action")
