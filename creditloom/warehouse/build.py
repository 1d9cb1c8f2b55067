"""Warehouse loads: a full rebuild, and an incremental refresh of customers with new events."""

import logging

from pyspark.sql import DataFrame, Observation

from creditloom.functions import columns
from creditloom.lake.profile import register_raw_views
from creditloom.operators.bloom import BloomFilter
from creditloom.operators.frames import union_all
from creditloom.operators.joins import filter_by_keys
from creditloom.session import run_in_parallel, materialize
from creditloom.sources.inputs import Events
from creditloom.sources.schemas import TOPICS
from creditloom.sources.table import Table
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.tables import dim_customers, fact_repayments, mart_portfolio

log = logging.getLogger(__name__)


def rebuild_warehouse(
    workspace: Workspace, events: Events, signal_rows: int | None = None
) -> dict[str, int]:
    """Overwrite the dimension, fact and mart tables and return the input row count for each topic.

    Pass `signal_rows` if the signal count is already known; the other topics are counted during the writes.
    """
    register_raw_views(events)
    applications_obs = Observation()
    repayments_obs = Observation()

    def write_dimension_and_mart() -> None:
        customers = dim_customers(events.applications).observe(
            applications_obs, *columns(rows="sum(total_applications)")
        )
        stored_customers = (
            workspace.table("warehouse/dim_customers").replace(customers).read()
        )
        workspace.mart().replace(mart_portfolio(events, stored_customers))

    fact = fact_repayments(events.repayments).observe(
        repayments_obs, *columns(rows="count(*)")
    )
    tasks = [
        write_dimension_and_mart,
        lambda: workspace.table("warehouse/fact_repayments").replace(fact),
        lambda: events.signals.count() if signal_rows is None else signal_rows,
    ]
    signal_count = run_in_parallel(workspace.spark, tasks)[-1]
    row_counts = (
        applications_obs.get["rows"] or 0,
        repayments_obs.get["rows"],
        signal_count,
    )
    counts_by_topic = {
        topic.name: count for topic, count in zip(TOPICS, row_counts, strict=True)
    }
    log.info("warehouse rebuilt from %s", counts_by_topic)
    return counts_by_topic


def refresh_mart(mart: Table, history: Events, new_events: Events) -> int:
    """Upsert the mart rows of the customers in `new_events`. `history` must include those events.

    Rows are recomputed from the full history, so the refresh is idempotent. A Bloom filter drops other
    customers' events at scan time, and its false positives are removed after aggregation. An exact join
    before aggregating would shuffle all of a pooled account's events to a single task.
    Returns the mart version written by the refresh.
    """
    affected_ids = materialize(
        union_all(df.select("customer_id") for df in new_events).distinct()
    )
    bloom_filter = BloomFilter(affected_ids)
    updates = filter_by_keys(
        mart_portfolio(Events(*map(bloom_filter.sieve, history))), affected_ids
    )
    version = mart.version + 1
    mart.upsert(updates)
    return version


def read_mart_changes(mart: Table, version: int) -> DataFrame:
    """Read a mart version with each row's change type: 'inserted', 'refreshed' or 'untouched'."""
    current = mart.read_versioned(version)
    previous = mart.read(version - 1).selectExpr(
        "customer_id AS known_id", "true AS was_known"
    )
    change_expr = f"CASE WHEN table_version < {version} THEN 'untouched' WHEN was_known THEN 'refreshed' ELSE 'inserted' END"
    joined = current.join(
        previous, current.customer_id.eqNullSafe(previous.known_id), "left"
    )
    return joined.selectExpr(
        *current.drop("table_version").columns, f"{change_expr} AS change"
    )
