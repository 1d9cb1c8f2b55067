"""What-if analysis of the portfolio under stricter lending policies."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions import columns, literal, one_of, percent, rounded, rows_of
from creditloom.operators.frames import union_all
from creditloom.sources.schemas import APPLICATIONS
from creditloom.warehouse.tables import HIGH_RISK_GRADES, LOSS_GIVEN_DEFAULT

GRADES = APPLICATIONS.allowed["risk_grade"]
TENURES = (3, 6, 12, 18, 24, 36)
MIN_TENURE = 12

# Mart columns required by the policy metrics, in addition to the label.
MONEY_COLUMNS = ("loan_amount", "risk_adjusted_return", "customer_ltv_proxy")

POLICY_AGGREGATES = {
    "taken": "count(*)",
    "delinquent": "sum(is_delinquent)",
    "lent": "sum(loan_amount)",
    "lent_to_delinquent": "sum(loan_amount * is_delinquent)",
    "total_return": "sum(risk_adjusted_return)",
    "returns": "count(risk_adjusted_return)",
    "total_clv": "sum(customer_ltv_proxy)",
    "clvs": "count(customer_ltv_proxy)",
}

POLICY_METRICS = {
    "customers": "coalesce(taken, 0)",
    "delinq_rate": rounded(percent("delinquent", "taken"), 1),
    "avg_return": rounded("try_divide(total_return, returns)", 0),
    "net_credit_loss_rate": rounded(
        percent(f"{literal(LOSS_GIVEN_DEFAULT)} * lent_to_delinquent", "lent"), 1
    ),
    "avg_clv": rounded("try_divide(total_clv, clvs)", 0),
}
RETAINED_SHARE_EXPR = "try_divide(coalesce(taken, 0), everyone)"


class Policy(NamedTuple):
    """A lending policy: its report label columns and the SQL predicate (`takes`) selecting approved mart rows."""

    labels: dict
    takes: str


def build_policy_filter(
    excluded_grades: Sequence[str] = HIGH_RISK_GRADES, min_tenure: int = MIN_TENURE
) -> str:
    """Build a SQL predicate that excludes the given grades and tenures below `min_tenure`.

    Unrecognised grades are kept. Rows with a null grade or tenure are excluded.
    """
    grade_condition = (
        f"NOT {one_of('risk_grade', excluded_grades)}"
        if excluded_grades
        else "risk_grade IS NOT NULL"
    )
    return f"{grade_condition} AND loan_tenure_months >= {min_tenure}"


def evaluate_policies(mart: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Return one row per policy with its labels, `POLICY_METRICS`, `total_return` and `kept_share` of customers.

    The mart is scanned once and never exploded. Customers with the same decisions across all policies
    are pre-aggregated, and only those few partial aggregates are expanded per policy.
    """
    decisions_expr = f"array({', '.join(policy.takes for policy in policies)})"
    partial_aggs = mart.groupBy(*columns(verdicts=decisions_expr)).agg(
        *columns(POLICY_AGGREGATES)
    )
    # A placeholder that matches no policy guarantees one output row per policy, even for an empty mart.
    placeholder_df = mart.sparkSession.sql("SELECT 0L AS taken")
    policy_rows_expr = rows_of(
        {name: literal(value) for name, value in policy.labels.items()}
        | {"is_taken": f"verdicts[{i}]"}
        for i, policy in enumerate(policies)
    )
    label_cols = list(policies[0].labels)
    return (
        union_all([partial_aggs, placeholder_df])
        .selectExpr(policy_rows_expr, *POLICY_AGGREGATES)
        .groupBy(*label_cols)
        .agg(
            *columns(
                {
                    name: f"sum({name}) FILTER (WHERE is_taken)"
                    for name in POLICY_AGGREGATES
                },
                everyone="sum(taken)",
            )
        )
        .select(
            *label_cols,
            *columns(
                POLICY_METRICS,
                total_return="total_return",
                kept_share=RETAINED_SHARE_EXPR,
            ),
        )
    )


def compare_to_baseline(mart: DataFrame, condition: str | None = None) -> DataFrame:
    """Compare the full portfolio ('baseline') with the rows matching `condition` (default: `build_policy_filter()`)."""
    scenarios = [
        Policy({"scenario": "baseline"}, "true"),
        Policy({"scenario": "policy"}, condition or build_policy_filter()),
    ]
    return evaluate_policies(mart, scenarios).select("scenario", *POLICY_METRICS)


def compute_policy_impact(scenarios: DataFrame) -> DataFrame:
    """Reshape the output of `compare_to_baseline` to one row per metric, with absolute and relative change."""
    value_exprs = {
        f"{scenario}_value": f"max(value) FILTER (WHERE scenario = '{scenario}')"
        for scenario in ("baseline", "policy")
    }
    change_expr = "policy_value - baseline_value"
    return (
        scenarios.unpivot("scenario", list(POLICY_METRICS), "metric", "value")
        .groupBy("metric")
        .agg(*columns(value_exprs))
        .select(
            "*",
            *columns(
                change=change_expr,
                change_pct=percent(change_expr, "abs(baseline_value)"),
            ),
        )
    )


def sweep_policies(mart: DataFrame) -> DataFrame:
    """Evaluate every combination of worst acceptable grade and minimum tenure."""
    grid = [
        Policy(
            {"worst_grade": grade, "min_tenure": tenure},
            build_policy_filter(GRADES[i + 1 :], tenure),
        )
        for i, grade in enumerate(GRADES)
        for tenure in TENURES
    ]
    return evaluate_policies(mart, grid).drop("kept_share")


def evaluate_score_cutoffs(scored_mart: DataFrame) -> DataFrame:
    """Evaluate approval cutoffs on delinquency `probability` from 10% to 100% in steps of 10%."""
    cutoffs = [
        Policy({"cutoff_pct": pct}, f"probability <= {literal(pct / 100)}")
        for pct in range(10, 101, 10)
    ]
    return evaluate_policies(scored_mart, cutoffs).drop("total_return")
