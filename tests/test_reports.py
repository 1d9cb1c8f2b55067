from datetime import datetime, timedelta

from creditloom.reports import arrears, early_warning, findings, policy, segments
from creditloom.sources.table import Table
from creditloom.warehouse.tables import dim_customers, mart_portfolio
from tests.support import (
    application,
    index_by_key,
    make_events,
    make_input_df,
    get_physical_plan,
    repayment,
    signal,
)


def test_policy_keeps_unknown_grades_and_drops_null_grades(spark):
    terms = [("A", 12), ("Z", 24), ("A", 6), ("D", 36), (None, 12), ("A", None)]
    applications = [
        application(customer_id=f"c{i}", risk_grade=grade, loan_tenure_months=tenure)
        for i, (grade, tenure) in enumerate(terms)
    ]
    mart_df = mart_portfolio(make_events(spark, applications))
    scenarios = index_by_key(policy.compare_to_baseline(mart_df), "scenario")
    assert (scenarios["baseline"]["customers"], scenarios["policy"]["customers"]) == (
        6,
        2,
    )
    assert (
        scenarios["baseline"]["net_credit_loss_rate"],
        scenarios["policy"]["net_credit_loss_rate"],
    ) == (6.7, 0)

    reject_all_impact = index_by_key(
        policy.compute_policy_impact(policy.compare_to_baseline(mart_df, "false")),
        "metric",
    )
    assert (
        reject_all_impact["customers"]["change_pct"],
        reject_all_impact["avg_return"]["change"],
    ) == (-100, None)


def test_channel_report_preserves_raw_values_and_normalizes_labels(spark):
    raw_channels = ["web", "APP", "app", " app", None]
    applications = [
        application(customer_id=repr(channel), origination_channel=channel)
        for channel in raw_channels
    ]
    report = findings.channel_report(
        mart_portfolio(make_events(spark, applications))
    ).collect()
    assert [(row.acquisition_channel, row.channel) for row in report] == [
        ("APP", "App (Direct)"),
        ("app", "App (Direct)"),
        ("web", "Web"),
        (" app", " app"),
        (None, None),
    ]
    assert report[0].turnaround == "1.5 days"


def test_vintage_curves_count_payment_before_origination_at_age_zero(spark):
    events = make_events(
        spark,
        [
            application(customer_id=customer_id, origination_date="2025-03-31")
            for customer_id in ("early", "next", "never")
        ],
        [
            repayment(customer_id="early", days_past_due=31, ts=datetime(2025, 1, 1)),
            repayment(customer_id="next", days_past_due=31, ts=datetime(2025, 4, 1)),
            repayment(customer_id="next", days_past_due=90, ts=datetime(2025, 9, 1)),
            repayment(customer_id="never", days_past_due=30),
        ],
    )
    curve_df = findings.compute_vintage_curves(
        dim_customers(events.applications), events.repayments
    )
    assert sorted(row[1:5] for row in curve_df.collect()) == [
        (0, 3, 1, 1),
        (1, 3, 1, 2),
    ]


def test_flag_backtest_outcome_window_is_60_to_90_days_inclusive(spark):
    signal_ts = datetime(2025, 1, 1, 23, 59)
    signals = [
        signal(customer_id=f"c{days}", ts=signal_ts, cash_flow_ratio=0.5)
        for days in (59, 60, 90, 91)
    ]
    delinquent_repayments = [
        repayment(
            customer_id=f"c{days}",
            days_past_due=31,
            emi_due_date=datetime(2025, 1, 1) + timedelta(days),
        )
        for days in (59, 60, 60, 90, 91)
    ]
    events = make_events(spark, repayments=delinquent_repayments, signals=signals * 2)
    assert early_warning.backtest_flags(
        events.signals, events.repayments
    ).collect() == [(True, False, 4, 4, 2, 0.5)]


def test_publish_findings_writes_reports_without_truncation(spark, workspace):
    grades = ["A", *(f"grade {i}" for i in range(120)), "z" * 200]
    applications = [
        application(customer_id=grade, risk_grade=grade) for grade in grades
    ]
    workspace.mart().replace(mart_portfolio(make_events(spark, applications)))
    for _ in range(2):
        findings.publish_findings(workspace)
    report_dfs = (
        workspace.table(f"reports/{name}").read()
        for name in ("grade", "channel", "cohort")
    )
    grade_rows, channel_rows, cohort_rows = (df.collect() for df in report_dfs)
    assert [row.risk_grade for row in grade_rows] == sorted(grades)
    assert grade_rows[0] == (1, "A", 1, 0, 11_500, 600, "Prime — Expand")
    assert channel_rows == [
        (1, "app", "App (Direct)", 122, 500, "1.5 days", 0, 11_500, "Best")
    ]
    assert cohort_rows == [(1, "2025-Q1", 122, 0, 11_500, "Baseline")]


def test_publish_findings_scans_once_and_keeps_null_segments_separate(
    spark, workspace, monkeypatch
):
    applications = [
        *[application()] * 2,
        application(customer_id=None, risk_grade=None),
        application(
            customer_id="c2",
            origination_channel=None,
            origination_date=None,
            loan_amount=None,
        ),
        application(
            customer_id="c3",
            risk_grade="",
            origination_channel="",
            approval_turnaround_days=None,
        ),
    ]
    mart_df = (
        workspace.mart()
        .replace(mart_portfolio(make_events(spark, applications)))
        .read()
    )
    plans, original_replace = [], Table.replace

    def spy_replace(table: Table, df):
        plans.append(get_physical_plan(df))
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", spy_replace)
    report_dfs = findings.publish_findings(workspace).values()
    report_builders = (
        findings.grade_report,
        findings.channel_report,
        findings.cohort_report,
    )
    assert [df.collect() for df in report_dfs] == [
        build_report(mart_df).collect() for build_report in report_builders
    ]
    assert len(plans) == 3 and not any("FileScan" in plan for plan in plans)
    assert (
        get_physical_plan(findings.compute_segment_metrics(mart_df)).count("FileScan")
        == 1
    )


def test_roll_rates_include_transitions_to_no_payment(spark):
    dpd_by_loan = {
        "cured": [45, -2, 0],
        "stopped": [45],
        "unrecorded": [None, 70],
        None: [1, 1],
    }
    repayments = [
        repayment(loan_id=loan_id, emi_due_date=due_date, days_past_due=days)
        for loan_id, dpd_history in dpd_by_loan.items()
        for due_date, days in zip(
            [datetime(2025, 12, 31), datetime(2026, 1, 1), datetime(2026, 2, 28)],
            dpd_history,
            strict=False,
        )
    ]
    assert sorted(
        arrears.compute_roll_rates(
            make_input_df(spark, "repayments", repayments * 2)
        ).collect()
    ) == [
        ("dpd_31_60", "no_payment", 1, 0.5),
        ("dpd_31_60", "on_time", 1, 0.5),
        ("dpd_60_plus", "no_payment", 1, 1),
        ("on_time", "on_time", 1, 1),
        ("unknown", "dpd_60_plus", 1, 1),
    ]


def test_segment_profitability_matches_hand_computed_values(spark):
    applications = [
        *(application(customer_id=f"good{i}") for i in range(3)),
        application(customer_id="bad", risk_grade="E"),
        application(
            customer_id="unpriced",
            loan_product="bnpl",
            loan_tenure_months=20,
            interest_rate=None,
        ),
    ]
    mart_df = mart_portfolio(make_events(spark, applications))
    assert sorted(segments.compute_product_tenure_profitability(mart_df).collect()) == [
        ("bnpl", "other", 1, 0, None, None, None),
        ("personal", "12_18", 4, 25, 1500, 6000, False),
    ]
    assert sorted(segments.find_unprofitable_segments(mart_df).collect()) == [
        ("E", product, channel, band, 1, 1, -28_500, -28_500)
        for product in ("(all)", "personal")
        for channel in ("(all)", "app")
        for band in ("(all)", "12_18")
    ]
