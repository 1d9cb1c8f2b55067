"""Streaming jobs that maintain tables from typed events.

No job sets a watermark, so late events are always counted and deduplication state never expires.
Partial aggregation runs before the shuffle, so a pooled account does not become a hot key.
Each job returns after processing the available data, unless `every` sets a trigger interval to keep it running.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.features.groups import BEHAVIORAL
from creditloom.functions import columns, month_label, one_of
from creditloom.operators.frames import union_all
from creditloom.operators.joins import fits_broadcast, filter_by_keys, lookup_join
from creditloom.reports.early_warning import get_flagged_signals
from creditloom.session import cached, materialize
from creditloom.sources.inputs import Events
from creditloom.sources.table import BatchId, Table
from creditloom.sources.workspace import Workspace
from creditloom.streaming.runner import run_stream, stream_into
from creditloom.warehouse import tables

HAS_CUSTOMER_ID = "customer_id IS NOT NULL"
# Maximum number of ids to push down to the Parquet reader as an IN filter.
MAX_LISTED_IDS = 1000


def maintain_mart(
    workspace: Workspace, events: Events, every: str | None = None
) -> Table:
    """Upsert the mart row of every customer affected by a micro-batch.

    The state holds running totals for all customers, including those with no application yet.
    Each topic's columns are null in rows from other topics, and the aggregates ignore nulls.
    """
    activity = union_all(
        [
            events.applications.selectExpr("*", "true AS is_application"),
            events.repayments.filter(HAS_CUSTOMER_ID).select(
                "*", *columns(tables.DELINQUENCY_EXPRS)
            ),
            events.signals.filter(HAS_CUSTOMER_ID).selectExpr("*", "true AS is_signal"),
        ]
    )
    profile_aggs = {
        name: tables.PROFILE_AGGREGATES[name] for name in tables.MART_PROFILE_COLUMNS
    }
    count_aggs = {
        "applications": "count(is_application)",
        "signal_rows": "count(is_signal)",
    }
    aggregates = columns(
        profile_aggs
        | tables.REPAYMENT_AGGREGATES
        | tables.SIGNAL_AGGREGATES
        | count_aggs
    )
    applicants = (
        activity.groupBy("customer_id").agg(*aggregates).filter("applications > 0")
    )
    return stream_into(
        workspace.mart(),
        tables.build_mart_from_totals(applicants),
        "update",
        every=every,
    )


def emit_alerts(
    workspace: Workspace, signals: DataFrame, every: str | None = None
) -> Table:
    """Append every signal that shows low cash flow or a volatility spike."""
    return stream_into(
        workspace.table("live/alerts"),
        get_flagged_signals(signals),
        "append",
        every=every,
    )


def deduplicate_repayments(
    workspace: Workspace, repayments: DataFrame, every: str | None = None
) -> Table:
    """Append repayments, deduplicated by `event_id`."""
    return stream_into(
        workspace.table("live/repayments"),
        _deduplicate_events(repayments),
        "append",
        every=every,
    )


def maintain_collections(
    workspace: Workspace, repayments: DataFrame, every: str | None = None
) -> Table:
    """Maintain deduplicated repayment totals by event-time (`ts`) month and days-past-due bucket."""
    derived_cols = columns(tables.DELINQUENCY_EXPRS, month=month_label("ts"))
    payments = _deduplicate_events(
        repayments.select(
            "event_id", "emi_amount", "amount_paid", "is_partial", *derived_cols
        )
    )
    aggregates = columns(
        payments="count(*)",
        partial_payments="count_if(is_partial)",
        total_due="coalesce(sum(emi_amount), 0)",
        total_paid="coalesce(sum(amount_paid), 0)",
        total_shortfall="coalesce(sum(shortfall), 0)",
    )
    monthly_totals = payments.groupBy("month", "dpd_bucket").agg(*aggregates)
    return stream_into(
        workspace.table("live/monthly_collections"),
        monthly_totals,
        "complete",
        every=every,
    )


def track_first_delinquency(
    workspace: Workspace, repayments: DataFrame, every: str | None = None
) -> Table:
    """Track each customer's first delinquent payment, maximum days past due and latest delinquency timestamp."""
    aggregates = columns(
        earliest="min(struct(ts, event_id, loan_id, days_past_due))",
        worst_dpd="max(days_past_due)",
        last_ts="max(ts)",
    )
    first_event_cols = columns(
        first_event_id="earliest.event_id",
        first_loan_id="earliest.loan_id",
        first_ts="earliest.ts",
        first_dpd="earliest.days_past_due",
    )
    delinquent_payments = repayments.filter(HAS_CUSTOMER_ID).filter(
        tables.DELINQUENCY_CONDITION
    )
    customers = (
        delinquent_payments.groupBy("customer_id")
        .agg(*aggregates)
        .select("customer_id", *first_event_cols, "worst_dpd", "last_ts")
    )
    return stream_into(
        workspace.table("live/first_delinquency", key="customer_id"),
        customers,
        "update",
        every=every,
    )


def maintain_online_store(
    workspace: Workspace, signals: DataFrame, every: str | None = None
) -> Table:
    """Upsert each customer's behavioural features, using the same definitions as the offline features."""
    freshness_aggs = {"signal_rows": "count(*)", "last_ts": "max(ts)"}
    features = (
        signals.filter(HAS_CUSTOMER_ID)
        .groupBy("customer_id")
        .agg(*columns(freshness_aggs | tables.SIGNAL_AGGREGATES))
        .select("customer_id", *freshness_aggs, *columns(tables.SIGNALS_WITH_DEFAULTS))
        .select("*", *columns(BEHAVIORAL.derived))
        .select("customer_id", *freshness_aggs, *BEHAVIORAL.features)
    )
    return stream_into(
        workspace.table("live/online_store", key="customer_id"),
        features,
        "update",
        every=every,
    )


def store_scores(workspace: Workspace, scores: DataFrame) -> DataFrame:
    """Write the champion model's scores, range-partitioned and sorted by `customer_id` for row group pruning."""
    sorted_scores = (
        materialize(scores)
        .repartitionByRange("customer_id")
        .sortWithinPartitions("customer_id")
    )
    return workspace.table("scores/champion").replace(sorted_scores).read()


def serve_score_requests(
    workspace: Workspace,
    requests: DataFrame,
    scores: DataFrame,
    every: str | None = None,
) -> Table:
    """Append a response to each request from the stored `scores`, which must have one row per customer.

    Each micro-batch is read once. The scores are shuffled only if a batch has too many customers to broadcast.
    """
    score_lookup = scores.select("customer_id", "model_id", "probability", "predicted")
    response_table = workspace.table("live/request_scores")

    def join_scores(batch_df: DataFrame) -> DataFrame:
        requested_ids = batch_df.select("customer_id").distinct()
        if len(id_rows := requested_ids.take(MAX_LISTED_IDS + 1)) <= MAX_LISTED_IDS:
            matched_scores = score_lookup.filter(
                one_of("customer_id", (row.customer_id for row in id_rows))
            )
        elif fits_broadcast(requested_ids):
            matched_scores = filter_by_keys(score_lookup, requested_ids, broadcast=True)
        else:
            return lookup_join(batch_df, score_lookup, "customer_id")
        return batch_df.join(matched_scores.hint("broadcast"), "customer_id", "left")

    def write_responses(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            response_exprs = (
                *batch_df.columns,
                "model_id IS NOT NULL AS is_found",
                *score_lookup.columns[1:],
            )
            response_table.append(
                join_scores(batch_df).selectExpr(*response_exprs), batch_id
            )

    projected_requests = requests.select("request_id", "requested_at", "customer_id")
    run_stream(
        projected_requests,
        f"{response_table.path}/_stream",
        write_responses,
        every=every,
    )
    return response_table


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, dropping duplicates within each Arrow batch first to reduce the shuffle."""
    return events.mapInArrow(_deduplicate_within_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["event_id"]), batch["event_id"]))
