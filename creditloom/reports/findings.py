"""Standard reports: portfolio KPIs, risk grades, acquisition channels and origination cohorts.

Each report is a single aggregation of the mart. The grade, channel and cohort reports can share one: pass the
result of `compute_segment_metrics` as `figures`. Only the small aggregated results are sorted and numbered.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from creditloom.functions import (
    columns,
    iso_date,
    literal,
    lookup,
    one_of,
    percent,
    quarter_label,
    rounded,
)
from creditloom.operators.frames import union_all
from creditloom.session import run_in_parallel, materialize
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.tables import DELINQUENCY_CONDITION

# Display labels for grades, channels (in report order) and monitored cohorts.
GRADE_RECOMMENDATIONS = {
    "A": "Prime — Expand",
    "B": "Near-Prime — Grow",
    "C": "Subprime — Price Higher",
    "D": "High Risk — Restrict",
    "E": "Very High — Suspend",
}
CHANNEL_NAMES = {
    "app": "App (Direct)",
    "web": "Web",
    "agent": "Agent",
    "partner": "Partner",
}
CHANNEL_RATINGS = {
    "app": "Best",
    "web": "Good",
    "agent": "Marginal",
    "partner": "Surprising",
}
COHORT_TRENDS = {
    "2025-Q1": "Baseline",
    "2025-Q4": "Spike",
    "2026-Q1": "Recovery",
    "2026-Q2": "Elevated",
}

SEGMENT_METRICS = {
    "customers": "count(*)",
    "delinquency_pct": rounded("100 * avg(is_delinquent)", 1),
    "avg_return": rounded("avg(risk_adjusted_return)", 0),
}
REPORT_METRICS = SEGMENT_METRICS | {
    "avg_clv": rounded("avg(customer_ltv_proxy)", 0),
    "avg_cac": rounded("avg(cost_of_acquisition_inr)", 0),
    "turnaround_days": rounded("avg(avg_approval_turnaround_days)", 1),
}
SEGMENT_COLUMNS = ("risk_grade", "acquisition_channel", "cohort_quarter")


def summarize_portfolio(mart: DataFrame) -> DataFrame:
    """Return a single row with the ten portfolio KPIs."""
    metric_cols = columns(
        total_customers="count(*)",
        avg_income=rounded("avg(income_monthly)", 0),
        avg_credit_score=rounded("avg(credit_score_proxy)", 1),
        delinquent_count="count_if(is_delinquent = 1)",
        delinquency_rate_pct=rounded("100 * avg(is_delinquent)", 2),
        avg_cac_inr=rounded("avg(cost_of_acquisition_inr)", 0),
        avg_turnaround_days=rounded("avg(avg_approval_turnaround_days)", 1),
        avg_risk_adj_return=rounded("avg(risk_adjusted_return)", 0),
        avg_clv_proxy=rounded("avg(customer_ltv_proxy)", 0),
        cohort_count="count(DISTINCT cohort_quarter)",
    )
    return mart.agg(*metric_cols)


def compute_segment_metrics(mart: DataFrame) -> DataFrame:
    """Compute metrics by grade, channel and cohort in one pass. `segment` names each row's grouping column."""
    cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN {literal(name)}" for name in SEGMENT_COLUMNS
    )
    grouped = mart.groupingSets([[name] for name in SEGMENT_COLUMNS], *SEGMENT_COLUMNS)
    return grouped.agg(*columns(REPORT_METRICS, segment=f"CASE {cases} END"))


def grade_report(mart: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Report customer count, delinquency, return, lifetime value and lending recommendation per risk grade."""
    grade_metrics = _select_segment_metrics(
        "risk_grade", [*SEGMENT_METRICS, "avg_clv"], mart, figures
    )
    report = grade_metrics.select(
        "*", *columns(assessment=lookup("risk_grade", GRADE_RECOMMENDATIONS))
    )
    return _with_row_number(report, "risk_grade NULLS LAST")


def channel_report(mart: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Report cost, approval turnaround, delinquency and return per acquisition channel.

    Channel names that differ only in case remain separate rows but get the same labels.
    """
    # Known channel names are ASCII, so `translate` avoids loading the Unicode case tables that `lower` needs.
    channel_key = (
        f"translate(acquisition_channel, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    output_cols = columns(
        channel=lookup(channel_key, CHANNEL_NAMES, otherwise="acquisition_channel"),
        customers="customers",
        avg_cac="avg_cac",
        turnaround="concat(string(try_cast(turnaround_days AS DECIMAL(38, 1))), ' days')",
        delinquency_pct="delinquency_pct",
        avg_return="avg_return",
        unit_economics=lookup(channel_key, CHANNEL_RATINGS),
    )
    sort_key = lookup(
        channel_key, {channel: i for i, channel in enumerate(CHANNEL_NAMES)}
    )
    channel_metrics = _select_segment_metrics(
        "acquisition_channel",
        [*SEGMENT_METRICS, "avg_cac", "turnaround_days"],
        mart,
        figures,
    )
    report = channel_metrics.select("acquisition_channel", *output_cols)
    return _with_row_number(
        report, f"{sort_key} NULLS LAST, acquisition_channel NULLS LAST"
    )


def cohort_report(
    mart: DataFrame,
    trends: dict[str, str] = COHORT_TRENDS,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Report delinquency and return for the origination quarters in `trends`, each with its static label."""
    cohort_metrics = _select_segment_metrics(
        "cohort_quarter", [*SEGMENT_METRICS], mart, figures
    ).filter(one_of("cohort_quarter", trends))
    return _with_row_number(
        cohort_metrics.select("*", *columns(trend=lookup("cohort_quarter", trends))),
        "cohort_quarter",
    )


def publish_findings(workspace: Workspace) -> dict[str, DataFrame]:
    """Overwrite the three `reports/<name>` tables from a single mart snapshot and read them back."""
    mart = workspace.mart().read()
    segment_metrics = materialize(compute_segment_metrics(mart))
    reports = {
        "grade": grade_report(mart, segment_metrics),
        "channel": channel_report(mart, segment_metrics),
        "cohort": cohort_report(mart, figures=segment_metrics),
    }
    write_tasks = (
        partial(workspace.table(f"reports/{name}").replace, df)
        for name, df in reports.items()
    )
    return {
        name: table.read()
        for name, table in zip(
            reports, run_in_parallel(workspace.spark, write_tasks), strict=True
        )
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the grade, channel and cohort reports into a common schema."""
    label_cols = {
        "grade": columns(segment="risk_grade", remark="assessment"),
        "channel": columns(segment="channel", remark="unit_economics"),
        "cohort": columns(segment="cohort_quarter", remark="trend"),
    }
    return union_all(
        reports[name].select(
            *columns(report=literal(name)), "row_no", segment, *SEGMENT_METRICS, remark
        )
        for name, (segment, remark) in label_cols.items()
    )


def compute_vintage_curves(customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Count new and cumulative first delinquencies by origination cohort and months on book."""
    originations = customers.select(
        "customer_id", *columns(originated_on=iso_date("origination_date"))
    ).dropna()
    first_delinquencies = (
        repayments.filter(DELINQUENCY_CONDITION)
        .groupBy("customer_id")
        .agg(*columns(late_at="min(ts)"))
    )
    months_expr = "12 * (year(late_at) - year(originated_on)) + month(late_at) - month(originated_on)"
    # Never-delinquent customers have a null `months_on_book`. They count towards cohort size and are then dropped.
    group_cols = columns(
        cohort_quarter=quarter_label("originated_on"),
        months_on_book=f"IF({months_expr} < 0, 0, {months_expr})",
    )
    curve_cols = columns(
        cohort_customers="sum(count) OVER (PARTITION BY cohort_quarter)",
        newly_late="count",
        cumulative_late="sum(count) OVER (PARTITION BY cohort_quarter ORDER BY months_on_book NULLS LAST)",
    )
    return (
        originations.join(first_delinquencies, "customer_id", "left")
        .groupBy(*group_cols)
        .count()
        .select("cohort_quarter", "months_on_book", *curve_cols)
        .filter("months_on_book IS NOT NULL")
        .select(
            "*", *columns(cumulative_pct=percent("cumulative_late", "cohort_customers"))
        )
    )


def _select_segment_metrics(
    segment_col: str,
    metric_names: Sequence[str],
    mart: DataFrame,
    figures: DataFrame | None,
) -> DataFrame:
    if figures is None:
        return mart.groupBy(segment_col).agg(
            *columns({name: REPORT_METRICS[name] for name in metric_names})
        )
    return figures.filter(f"segment = {literal(segment_col)}").select(
        segment_col, *metric_names
    )


def _with_row_number(report: DataFrame, order_by: str) -> DataFrame:
    return report.selectExpr(f"row_number() OVER (ORDER BY {order_by}) AS row_no", "*")
