"""Transformations that build the warehouse tables from events.

Each topic is aggregated to one row per customer before any join. This avoids skew: partial aggregation
reduces a pooled account with a third of all events to one row per map task. The three join inputs also
reuse the partitioning from their aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions import (
    columns,
    iso_date,
    merged_over,
    one_of,
    quarter_label,
    rounded,
    subtotals,
)
from creditloom.operators.frames import union_all
from creditloom.sources.inputs import Events

# A customer is delinquent if any payment exceeds this many days past due, or if they have a high-risk grade.
DELINQUENCY_THRESHOLD_DAYS = 30
HIGH_RISK_GRADES = ("D", "E")
# The share of a delinquent loan that is expected to be lost.
LOSS_GIVEN_DEFAULT = 0.40

DELINQUENCY_CONDITION = f"days_past_due > {DELINQUENCY_THRESHOLD_DAYS}"

# Columns are aggregated independently, so a customer's row may mix values from several applications.
PROFILE_AGGREGATES = {
    "age": "max(age)",
    "income_monthly": "max(income_monthly)",
    "employment_type": "max(employment_type)",
    "city_tier": "max(city_tier)",
    "credit_score_proxy": "max(credit_score_proxy)",
    "acquisition_channel": "max(origination_channel)",
    "risk_grade": "max(risk_grade)",
    "primary_product": "max(loan_product)",
    "loan_amount": "max(loan_amount)",
    "loan_tenure_months": "max(loan_tenure_months)",
    "interest_rate": "max(interest_rate)",
    "total_applications": "count(*)",
    "approved_count": "count_if(approval_status = 'approved')",
    "last_seen_date": "date(max(ts))",
    "origination_date": "min(origination_date)",
    "cost_of_acquisition_inr": "max(cost_of_acquisition_inr)",
    "avg_approval_turnaround_days": "avg(approval_turnaround_days)",
}

MART_PROFILE_COLUMNS = (
    "age",
    "income_monthly",
    "employment_type",
    "city_tier",
    "credit_score_proxy",
    "acquisition_channel",
    "risk_grade",
    "primary_product",
    "approved_count",
    "loan_amount",
    "loan_tenure_months",
    "interest_rate",
    "cost_of_acquisition_inr",
    "avg_approval_turnaround_days",
    "origination_date",
)

REPAYMENT_AGGREGATES = {
    "emis": "count(loan_id)",
    "late_emis": "count_if(dpd_bucket <> 'on_time')",
    "shortfall": "sum(shortfall)",
    "avg_dpd": "avg(days_past_due)",
    "max_dpd": "max(days_past_due)",
    "partial_payment_rate": "try_divide(count_if(is_partial), count(dpd_bucket))",
}

# Mart column -> source signal column, for the avg and max aggregates.
SIGNAL_AVG_COLUMNS = {
    "avg_balance": "avg_monthly_balance",
    "avg_balance_volatility": "balance_volatility",
    "avg_cash_flow_ratio": "cash_flow_ratio",
}
SIGNAL_MAX_COLUMNS = {
    "max_spending_shocks": "num_spending_shocks",
    "missed_bills": "missed_bill_payments",
}
SIGNAL_AGGREGATES = {
    **{name: f"avg({source})" for name, source in SIGNAL_AVG_COLUMNS.items()},
    **{name: f"max({source})" for name, source in SIGNAL_MAX_COLUMNS.items()},
}

# Missing signal aggregates default to 0, except the cash flow ratio, which defaults to 1 (inflow equals outflow).
SIGNALS_WITH_DEFAULTS = {
    name: f"coalesce({name}, {int(name == 'avg_cash_flow_ratio')})"
    for name in SIGNAL_AGGREGATES
}

# The first matching branch applies, so an early payment is 'dpd_1_30' and a null `days_past_due` is 'dpd_60_plus'.
DELINQUENCY_EXPRS = {
    "dpd_bucket": """CASE WHEN days_past_due = 0 THEN 'on_time' WHEN days_past_due <= 30 THEN 'dpd_1_30'
        WHEN days_past_due <= 60 THEN 'dpd_31_60' ELSE 'dpd_60_plus' END""",
    "shortfall": "emi_amount - amount_paid",
}


def dim_customers(applications: DataFrame, period: str | None = None) -> DataFrame:
    """Aggregate applications to one row per `customer_id`; null ids are grouped into a single row.

    If a `period` column is given, return partial aggregates (see `subtotals`) per customer and period.
    """
    return _aggregate_by_customer_period(applications, PROFILE_AGGREGATES, period)


def fact_repayments(repayments: DataFrame) -> DataFrame:
    """Return every repayment with its date, days-past-due bucket and shortfall."""
    payment_cols = (
        "emi_amount",
        "amount_paid",
        "days_past_due",
        "is_partial",
        "payment_mode",
    )
    date_cols = columns(repayment_date="date(ts)")
    return repayments.select(
        "customer_id", "loan_id", *date_cols, *payment_cols, *columns(DELINQUENCY_EXPRS)
    )


def mart_portfolio(
    events: Events, customers: DataFrame | None = None, period: str | None = None
) -> DataFrame:
    """Build the mart using the portfolio's established counting convention.

    Replayed events are counted, and a customer's instalment counts and shortfall are multiplied by their
    number of behavioural signals. `build_deduplicated_mart` avoids both effects. Pass `customers` to reuse
    a precomputed customer dimension.

    Pass a `period` column to get the history of customers with a non-null id: one snapshot as of the end of each
    period in which they had events. It is valid until the end of `next_period`, which is null for the latest row.
    """
    customers = (
        dim_customers(events.applications, period) if customers is None else customers
    )
    return build_mart_from_totals(
        _compute_customer_totals(customers, events, period),
        keep=(period, "next_period") if period else (),
    )


def build_deduplicated_mart(events: Events) -> DataFrame:
    """Build the mart with every event counted once."""
    # Duplicate events are identical rows, so `distinct` removes them. Drop unused columns first to reduce the shuffle.
    deduplicated = Events(
        events.applications.drop("event_type").distinct(),
        events.repayments.drop(
            "event_type", "ts", "emi_due_date", "payment_mode"
        ).distinct(),
        events.signals.drop("event_type", "ts", "app_login_frequency").distinct(),
    )
    return build_mart_from_totals(
        _compute_customer_totals(
            dim_customers(deduplicated.applications), deduplicated
        ),
        once_per_signal=False,
    )


def _aggregate_by_customer_period(
    rows: DataFrame, aggregates: dict[str, str], period: str | None
) -> DataFrame:
    if period is None:
        return rows.groupBy("customer_id").agg(*columns(aggregates))
    return rows.groupBy("customer_id", period).agg(*columns(subtotals(aggregates)))


def _compute_customer_totals(
    customers: DataFrame, events: Events, period: str | None = None
) -> DataFrame:
    signal_aggs = SIGNAL_AGGREGATES | {"signal_rows": "count(*)"}
    repayment_totals = _aggregate_by_customer_period(
        events.repayments.select("*", *columns(DELINQUENCY_EXPRS)),
        REPAYMENT_AGGREGATES,
        period,
    )
    signal_totals = _aggregate_by_customer_period(events.signals, signal_aggs, period)
    if period is None:
        return customers.join(repayment_totals, "customer_id", "left").join(
            signal_totals, "customer_id", "left"
        )
    aggregates = PROFILE_AGGREGATES | REPAYMENT_AGGREGATES | signal_aggs
    return _compute_running_totals(
        union_all([customers, repayment_totals, signal_totals]), aggregates, period
    ).filter("total_applications > 0")


def _compute_running_totals(
    parts: DataFrame, aggregates: dict[str, str], period: str
) -> DataFrame:
    """Compute each customer's cumulative aggregates as of each period.

    A customer has at most one row per topic and period, so window partitions stay small even for a pooled account.
    """
    window_spec = f"PARTITION BY customer_id ORDER BY {period}"
    running_aggs = merged_over(aggregates, f"{window_spec} ROWS UNBOUNDED PRECEDING")
    return (
        parts.filter("customer_id IS NOT NULL")
        .select(
            "customer_id",
            period,
            *columns(running_aggs, next_period=f"lead({period}) OVER ({window_spec})"),
        )
        .filter(f"next_period IS DISTINCT FROM {period}")
    )


def build_mart_from_totals(
    totals: DataFrame, once_per_signal: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Build mart rows from each customer's profile, repayment and signal totals, passing through the `keep` columns."""
    multiplier = "greatest(signal_rows, 1)" if once_per_signal else "1"
    is_delinquent = f"max_dpd > {DELINQUENCY_THRESHOLD_DAYS} OR {one_of('risk_grade', HIGH_RISK_GRADES)}"
    behaviour_exprs = {
        "cohort_quarter": f"coalesce({quarter_label('originated_on')}, '-Q')",
        "total_emis": f"{multiplier} * coalesce(emis, 0)",
        "avg_dpd": "coalesce(avg_dpd, 0)",
        "max_dpd": "coalesce(max_dpd, 0)",
        "delinquent_emis": f"{multiplier} * coalesce(late_emis, 0)",
        "total_shortfall": f"{multiplier} * coalesce(shortfall, 0)",
        "partial_payment_rate": "coalesce(partial_payment_rate, 0)",
        **SIGNALS_WITH_DEFAULTS,
        "is_delinquent": f"IF({is_delinquent}, 1, 0)",
    }
    net_yield = f"interest_rate / 100 * loan_tenure_months / 12 - {LOSS_GIVEN_DEFAULT}D * is_delinquent"
    profitability_exprs = {
        "risk_adjusted_return": rounded(
            f"loan_amount * ({net_yield}) - cost_of_acquisition_inr", 2
        ),
        "customer_ltv_proxy": rounded(
            "income_monthly / 1000 * loan_tenure_months / (1 + is_delinquent)", 2
        ),
    }
    return (
        totals.selectExpr("*", f"{iso_date('origination_date')} AS originated_on")
        .select("customer_id", *keep, *MART_PROFILE_COLUMNS, *columns(behaviour_exprs))
        .select("*", *columns(profitability_exprs))
    )


def find_orphan_events(events: Events) -> DataFrame:
    """Summarize the repayments and signals excluded from the mart, per customer id with no application."""
    activity = union_all(
        [
            events.repayments.selectExpr(
                "customer_id", "ts", "true AS is_repayment", "amount_paid"
            ),
            events.signals.selectExpr("customer_id", "ts", "false AS is_repayment"),
        ]
    )
    aggregates = columns(
        repayment_rows="count_if(is_repayment)",
        signal_rows="count_if(NOT is_repayment)",
        amount_paid="coalesce(sum(amount_paid), 0)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    # The count stops Spark from optimising away the aggregation and shuffling a pooled account's rows to one task.
    applicants = events.applications.groupBy("customer_id").count()
    joined = (
        activity.groupBy("customer_id")
        .agg(*aggregates)
        .join(applicants, "customer_id", "left")
    )
    return joined.filter("count IS NULL").drop("count")
