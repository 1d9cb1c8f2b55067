"""Schemas for the three event topics and the other input tables."""

from dataclasses import dataclass


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())


@dataclass(frozen=True, eq=False)
class Topic:
    """An event stream's schema: its column types and the allowed values of its categorical columns."""

    name: str
    types: dict[str, str]
    allowed: dict[str, tuple[str, ...]]

    @property
    def columns(self) -> list[str]:
        return list(self.types)


ENVELOPE_TYPES = {
    "event_id": "string",
    "event_type": "string",
    "ts": "timestamp_ntz",
    "customer_id": "string",
}

APPLICATIONS = Topic(
    "loan_applications",
    types={
        **ENVELOPE_TYPES,
        "age": "bigint",
        "income_monthly": "double",
        "employment_type": "string",
        "city_tier": "string",
        "credit_score_proxy": "double",
        "loan_amount": "double",
        "loan_tenure_months": "bigint",
        "loan_product": "string",
        "interest_rate": "double",
        "origination_channel": "string",
        "approval_status": "string",
        "risk_grade": "string",
        "origination_date": "string",
        "cost_of_acquisition_inr": "double",
        "approval_turnaround_days": "double",
    },
    allowed={
        "event_type": ("loan_application",),
        "employment_type": ("salaried", "self_employed", "gig", "unemployed"),
        "city_tier": ("tier1", "tier2", "tier3"),
        "loan_product": ("personal", "bnpl", "sme_working_capital"),
        "origination_channel": ("app", "web", "agent", "partner"),
        "approval_status": ("approved", "rejected", "manual_review"),
        "risk_grade": ("A", "B", "C", "D", "E"),
    },
)

REPAYMENTS = Topic(
    "repayments",
    types={
        **ENVELOPE_TYPES,
        "loan_id": "string",
        "emi_due_date": "timestamp_ntz",
        "emi_amount": "double",
        "amount_paid": "double",
        "days_past_due": "bigint",
        "payment_mode": "string",
        "is_partial": "boolean",
    },
    allowed={
        "event_type": ("repayment",),
        "payment_mode": ("upi", "netbanking", "auto_debit", "cash"),
    },
)

SIGNALS = Topic(
    "behavioral_signals",
    types={
        **ENVELOPE_TYPES,
        "avg_monthly_balance": "double",
        "balance_volatility": "double",
        "num_spending_shocks": "bigint",
        "cash_flow_ratio": "double",
        "app_login_frequency": "bigint",
        "missed_bill_payments": "bigint",
    },
    allowed={"event_type": ("behavioral_signal",)},
)

TOPICS = (APPLICATIONS, REPAYMENTS, SIGNALS)

# Column names and SQL types of every input table.
INPUT_TYPES = {topic.name: topic.types for topic in TOPICS} | {
    "topic_lines": {
        "line_id": "bigint",
        "topic": "string",
        "delivery_date": "date",
        "line_text": "string",
    },
    "feature_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "customer_id": "string",
        "feature_groups": "array<string>",
    },
    "signal_arrivals": {
        "arrival_id": "bigint",
        "event_id": "string",
        "arrived_at": "timestamp_ntz",
    },
    "model_scores": {
        "model_id": "string",
        "customer_id": "string",
        "scored_at": "timestamp_ntz",
        "probability": "double",
        "outcome": "int",
    },
    "model_cards": {
        "model_id": "string",
        "model_name": "string",
        "model_version": "int",
        "status": "string",
        "registered": "string",
        "metrics": "struct<auc: double, gini: double, precision: double, recall: double, f1: double>",
        "features": "array<string>",
        "n_features": "int",
        "params": "string",
        "notes": "string",
        "model_path": "string",
    },
    "model_nodes": {
        "node_id": "bigint",
        "model_id": "string",
        "tree_no": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "yes_id": "bigint",
        "no_id": "bigint",
        "missing_id": "bigint",
        "leaf_value": "double",
        "gain": "double",
        "cover": "double",
    },
    "model_weights": {
        "model_id": "string",
        "feature": "string",
        "weight": "double",
        "center": "double",
        "spread": "double",
    },
}
SCHEMAS = {name: to_ddl(types) for name, types in INPUT_TYPES.items()}
