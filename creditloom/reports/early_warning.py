"""Early warning flags for low cash flow and balance volatility, with a backtest against delinquency."""

from pyspark.sql import DataFrame

from creditloom.features.groups import LOW_CASH_FLOW, VOLATILITY_SPIKE
from creditloom.functions import above, below, columns, literal
from creditloom.operators.frames import union_all
from creditloom.warehouse.tables import DELINQUENCY_CONDITION

# Target lead time (min, max) in days between a warning and the payment's due date.
LEAD_DAYS = (60, 90)

# Individual signals are compared exactly. Only averages need a floating-point tolerance.
SIGNAL_FLAGS = {
    "low_cash_flow": f"coalesce(cash_flow_ratio < {literal(LOW_CASH_FLOW)}, false)",
    "volatility_spike": f"coalesce(balance_volatility > {literal(VOLATILITY_SPIKE)}, false)",
}
CUSTOMER_FLAGS = {
    "low_cash_flow": below("avg_cash_flow_ratio", LOW_CASH_FLOW),
    "volatility_spike": above("avg_balance_volatility", VOLATILITY_SPIKE),
}


def get_flagged_customers(mart: DataFrame) -> DataFrame:
    """Return customers whose averages trigger a flag. `still_good` marks non-delinquent candidates for outreach."""
    output_cols = (
        "customer_id",
        "avg_cash_flow_ratio",
        "avg_balance_volatility",
        *CUSTOMER_FLAGS,
        "flag_count",
    )
    return _filter_flagged(mart, CUSTOMER_FLAGS).selectExpr(
        *output_cols, "is_delinquent = 0 AS still_good"
    )


def get_flagged_signals(signals: DataFrame) -> DataFrame:
    """Return signals that individually trigger a flag. `signals` may be a streaming DataFrame."""
    output_cols = (
        "event_id",
        "customer_id",
        "ts",
        "cash_flow_ratio",
        "balance_volatility",
        *SIGNAL_FLAGS,
        "flag_count",
    )
    return _filter_flagged(signals, SIGNAL_FLAGS).select(*output_cols)


def backtest_flags(
    signals: DataFrame, repayments: DataFrame, lead_days: tuple[int, int] = LEAD_DAYS
) -> DataFrame:
    """Compute, per flag combination, how often a delinquent payment fell due `lead_days` after a signal.

    To avoid a join, signals and payments are unioned and aggregated to at most a few rows per customer
    and day, regardless of account activity. A forward-looking window then finds the delinquencies.
    """
    flags = list(SIGNAL_FLAGS)
    unique_signals = signals.select(
        "event_id", "customer_id", *columns(SIGNAL_FLAGS, day="unix_date(date(ts))")
    ).distinct()
    delinquencies = repayments.filter(DELINQUENCY_CONDITION).select(
        "customer_id", *columns(day="unix_date(date(emi_due_date))")
    )
    lookahead_window = "PARTITION BY customer_id ORDER BY day RANGE BETWEEN {} FOLLOWING AND {} FOLLOWING".format(
        *lead_days
    )
    per_customer = (
        union_all([unique_signals, delinquencies])
        .dropna(subset=["customer_id", "day"])
        .groupBy("customer_id", "day", *flags)
        .agg(*columns(seen="count(event_id)"))
        .selectExpr("*", f"bool_or(seen = 0) OVER ({lookahead_window}) AS is_followed")
        .filter("seen > 0")
        .groupBy("customer_id", *flags)
        .agg(*columns(seen="sum(seen)", followed="sum(IF(is_followed, seen, 0))"))
    )
    metric_cols = columns(
        signals="sum(seen)",
        customers="count(*)",
        followed_signals="sum(followed)",
        followed_rate="sum(followed) / sum(seen)",
    )
    return per_customer.groupBy(*flags).agg(*metric_cols)


def _filter_flagged(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    count_expr = " + ".join(f"int({name})" for name in flags)
    return (
        df.select("*", *columns(flags))
        .filter(" OR ".join(flags))
        .selectExpr("*", f"{count_expr} AS flag_count")
    )
