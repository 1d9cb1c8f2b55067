"""Point-in-time behavioural features, for training sets and audits that must avoid leaking future data."""

from pyspark.sql import DataFrame

from creditloom.features.groups import BEHAVIORAL
from creditloom.functions import columns
from creditloom.operators.frames import union_all
from creditloom.operators.joins import lookup_join
from creditloom.warehouse.tables import (
    SIGNAL_AVG_COLUMNS,
    SIGNAL_MAX_COLUMNS,
    SIGNALS_WITH_DEFAULTS,
)


def deduplicate_signals_with_known_at(
    signals: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Deduplicate signals by `event_id` and add `known_at`: the later of `ts` and the first logged arrival, if any."""
    first_arrivals_df = arrivals.groupBy("event_id").agg(
        *columns(arrived_at="min(arrived_at)")
    )
    joined_df = signals.dropDuplicates(["event_id"]).join(
        first_arrivals_df, "event_id", "left"
    )
    return joined_df.selectExpr(
        *signals.columns, "greatest(ts, arrived_at) AS known_at"
    )


def compute_point_in_time_features(
    requests: DataFrame, signals: DataFrame
) -> DataFrame:
    """Compute behavioural features from signals known before each request's date, matching a nightly snapshot.

    `signals` is the output of `deduplicate_signals_with_known_at`. Requests are never joined to individual
    signals. Both are aggregated to one row per customer and day, so even a pooled account's window partition
    is bounded by the number of days. Requests with no prior signals get the mart's defaults.
    """
    request_days_df = requests.select("customer_id", *columns(day="date(requested_at)"))
    signal_days_df = signals.select(
        "customer_id",
        *columns(
            SIGNAL_AVG_COLUMNS | SIGNAL_MAX_COLUMNS,
            day="date(known_at)",
            is_signal="true",
        ),
    )

    prior_days_window = "OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_aggs = {"signal_rows": "count(is_signal)"}
    cumulative_aggs = {"signal_rows": f"sum(signal_rows) {prior_days_window}"}
    for name in SIGNAL_AVG_COLUMNS:
        daily_aggs |= {f"{name}_sum": f"sum({name})", f"{name}_count": f"count({name})"}
        cumulative_aggs[name] = (
            f"try_divide(sum({name}_sum) {prior_days_window}, sum({name}_count) {prior_days_window})"
        )
    for name in SIGNAL_MAX_COLUMNS:
        daily_aggs[name], cumulative_aggs[name] = (
            f"max({name})",
            f"max({name}) {prior_days_window}",
        )

    snapshots_df = (
        union_all([request_days_df, signal_days_df])
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "day")
        .agg(*columns(daily_aggs, is_asked="bool_or(is_signal IS NULL)"))
        .select(
            "is_asked", *columns(cumulative_aggs, occasion="struct(customer_id, day)")
        )
        .filter("is_asked")
    )
    keyed_requests_df = requests.selectExpr(
        "*", "struct(customer_id, date(requested_at) AS day) AS occasion"
    )
    request_cols = ("request_id", "requested_at", "customer_id")
    return (
        lookup_join(keyed_requests_df, snapshots_df, "occasion")
        .select(
            *request_cols,
            *columns(SIGNALS_WITH_DEFAULTS, signal_rows="coalesce(signal_rows, 0)"),
        )
        .select("*", *columns(BEHAVIORAL.derived))
        .select(*request_cols, "signal_rows", *BEHAVIORAL.features)
    )
