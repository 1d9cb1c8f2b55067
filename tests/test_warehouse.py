from unittest.mock import Mock

from creditloom.operators import joins
from creditloom.session import materialize
from creditloom.sources.inputs import Events, read_events
from creditloom.warehouse import build, queries, tables
from tests.support import (
    application,
    assert_same_rows,
    index_by_key,
    connect_duckdb,
    fetch_reference_records,
    make_events,
    make_input_df,
    collect_records,
    repayment,
    session_settings,
    signal,
)


def test_pre_join_aggregation_matches_post_join_aggregation(spark, dirty_data):
    expected = fetch_reference_records(
        connect_duckdb(dirty_data), "mart_by_joined_events"
    )
    assert_same_rows(
        collect_records(queries.mart_portfolio(spark, dirty_data).select(*expected[0])),
        expected,
    )


def test_dpd_bucket_boundaries(spark):
    expected = {
        -1: "dpd_1_30",
        0: "on_time",
        30: "dpd_1_30",
        31: "dpd_31_60",
        60: "dpd_31_60",
        61: "dpd_60_plus",
    }
    expected[None] = "dpd_60_plus"
    repayments_df = make_input_df(
        spark, "repayments", (repayment(days_past_due=days) for days in expected)
    )
    fact_df = tables.fact_repayments(repayments_df)
    assert dict(fact_df.select("days_past_due", "dpd_bucket").collect()) == expected


def test_mart_matches_hand_computed_values(spark):
    events = make_events(
        spark,
        [
            application(),
            application(customer_id="quiet", origination_date="soon"),
            application(customer_id=None),
        ],
        [
            repayment(days_past_due=31, amount_paid=400.0, is_partial=True),
            repayment(),
            repayment(customer_id=None),
        ],
        [
            signal(),
            signal(),
            signal(cash_flow_ratio=None),
            signal(customer_id="stranger"),
        ],
    )
    mart = index_by_key(tables.mart_portfolio(events))
    columns = (
        "total_emis",
        "total_shortfall",
        "is_delinquent",
        "risk_adjusted_return",
        "customer_ltv_proxy",
    )
    assert {
        customer_id: [row[column] for column in columns]
        for customer_id, row in mart.items()
    } == {
        "c1": [6, 1800, 1, -28_500, 300],
        "quiet": [0, 0, 0, 11_500, 600],
        None: [0, 0, 0, 11_500, 600],
    }
    assert (mart["quiet"]["cohort_quarter"], mart["quiet"]["avg_cash_flow_ratio"]) == (
        "-Q",
        1,
    )


def test_deduplicated_mart_counts_each_event_once(spark):
    loan_application = application()
    late_repayment = repayment(days_past_due=9, amount_paid=400.0)
    normal_signal = signal()
    events = make_events(
        spark,
        [loan_application] * 2,
        [late_repayment, late_repayment, repayment()],
        [normal_signal, normal_signal, signal(avg_monthly_balance=0.0)],
    )
    columns = (
        "approved_count",
        "total_emis",
        "delinquent_emis",
        "total_shortfall",
        "avg_dpd",
        "avg_balance",
    )
    assert tables.build_deduplicated_mart(events).select(*columns).collect() == [
        (1, 2, 1, 600, 4.5, 10_000)
    ]


def test_finds_orphan_events_excluded_from_mart(spark):
    repayments = [
        repayment(),
        repayment(customer_id="C1"),
        repayment(customer_id="C1", amount_paid=None),
    ]
    events = make_events(
        spark,
        [application(), application(customer_id=None)],
        repayments,
        [signal(customer_id=None)],
    )
    assert {
        row[0]: row[1:4] for row in tables.find_orphan_events(events).collect()
    } == {"C1": (2, 0, 1000), None: (0, 1, 0)}


def test_rebuild_aggregates_applications_once(spark, workspace, monkeypatch):
    spy_dim_customers = Mock(wraps=tables.dim_customers)
    for module in (build, tables):
        monkeypatch.setattr(module, "dim_customers", spy_dim_customers)
    counts = build.rebuild_warehouse(
        workspace,
        make_events(spark, [application()] * 3, [repayment()] * 2, [signal()]),
    )
    assert (
        list(counts.values()),
        spy_dim_customers.call_count,
        workspace.mart().read().count(),
    ) == ([3, 2, 1], 1, 1)


def test_refresh_filters_out_unaffected_customers_before_aggregating(
    spark, workspace, monkeypatch
):
    customer_ids = [None, *(f"c{i}" for i in range(999))]
    event_factories = (application, repayment, signal)
    history = make_events(
        spark,
        *(
            [factory(customer_id=customer_id) for customer_id in customer_ids]
            for factory in event_factories
        ),
    )
    spy_mart_portfolio = Mock(wraps=tables.mart_portfolio)
    monkeypatch.setattr(build, "mart_portfolio", spy_mart_portfolio)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_events = make_events(
            spark,
            signals=[
                signal(customer_id=customer_id) for customer_id in customer_ids[:50]
            ],
        )
        build.refresh_mart(workspace.mart(), history, new_events)
    assert all(50 <= df.count() < 75 for df in spy_mart_portfolio.call_args.args[0])
    assert index_by_key(workspace.mart().read()).keys() == set(customer_ids[:50])


def test_refresh_upserts_only_affected_customers_and_is_idempotent(spark, workspace):
    applications = [application()]
    repayments = [repayment(customer_id="new")]
    new_application = application(customer_id="new")
    mart = workspace.mart().replace(
        tables.mart_portfolio(make_events(spark, applications, repayments))
    )
    history = make_events(spark, [*applications, new_application], repayments)
    for _ in range(2):
        build.refresh_mart(mart, history, make_events(spark, [new_application]))
    stored_df = mart.read_versioned().select(
        "customer_id", "total_emis", "table_version"
    )
    assert sorted(stored_df.collect()) == [("c1", 0, 0), ("new", 1, 2)]


def test_mart_history_matches_period_end_snapshots(spark, dirty_data):
    events = read_events(spark, dirty_data).map(
        lambda df, _: df.selectExpr("*", "trunc(ts, 'quarter') AS begun")
    )
    history_df = materialize(tables.mart_portfolio(events, period="begun"))
    for period_start in ("DATE '2025-04-01'", "DATE '2026-07-01'"):
        events_to_date = Events(
            *(
                df.filter(f"customer_id IS NOT NULL AND begun <= {period_start}")
                for df in events
            )
        )
        snapshot_df = history_df.filter(
            f"begun <= {period_start} AND (next_period IS NULL OR next_period > {period_start})"
        )
        assert_same_rows(
            collect_records(snapshot_df.drop("begun", "next_period")),
            collect_records(tables.mart_portfolio(events_to_date)),
        )
