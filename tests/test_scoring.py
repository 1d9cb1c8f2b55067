import math
from datetime import datetime
from itertools import combinations, product
from unittest.mock import Mock

import numpy as np
import pytest
from creditloom.scoring import backtest, importance, queries, shapley
from creditloom.scoring.backtest import backtest_by_quarter
from creditloom.scoring.comparison import compute_swap_sets
from creditloom.scoring.forest import Forest, Node
from creditloom.session import create_small_df
from tests.support import (
    application,
    index_by_key,
    connect_duckdb,
    fetch_reference_records,
    make_events,
    make_input_df,
    get_physical_plan,
    collect_records,
    repayment,
    session_settings,
    signal,
    fetch_sql_records,
)

FEATURE_NAMES = ["a", "b", "unused"]
ROWS = "customer_id string, is_delinquent int, features array<double>"

# Two trees: one splits on the same feature twice along a path, the other is a single leaf.
NODES = [
    Node(1, 0, 0, False, "a", 5.0, 2, 3, 2, 0.0, 1.0, 100.0),
    Node(2, 0, 1, False, "b", 1.0, 4, 5, 5, 0.0, 1.0, 70.0),
    Node.leaf(3, 0, 1, 2.0, 30.0),
    Node.leaf(4, 0, 2, -1.0, 20.0),
    Node(5, 0, 2, False, "a", 2.0, 6, 7, 7, 0.0, 1.0, 50.0),
    Node.leaf(6, 0, 3, -3.0, 10.0),
    Node.leaf(7, 0, 3, 0.5, 40.0),
    Node.leaf(8, 1, 0, 0.25, 100.0),
]


def brute_force_shapley(
    nodes: list[Node], feature_values: dict[str, float | None]
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating every subset of each tree's features."""
    nodes_by_id = {node.node_id: node for node in nodes}
    contributions = dict.fromkeys(feature_values, 0.0)

    def compute_expected_value(node: Node, subset: tuple) -> float:
        if node.is_leaf:
            return node.leaf_value
        yes = nodes_by_id[node.yes_id]
        no = nodes_by_id[node.no_id]
        value = feature_values[node.feature]
        if node.feature in subset:
            return compute_expected_value(
                (
                    nodes_by_id[node.missing_id]
                    if value is None
                    else yes if value < node.threshold else no
                ),
                subset,
            )
        return (
            yes.cover * compute_expected_value(yes, subset)
            + no.cover * compute_expected_value(no, subset)
        ) / (yes.cover + no.cover)

    for root in (node for node in nodes if node.node_depth == 0):
        features = {
            node.feature
            for node in nodes
            if node.tree_no == root.tree_no and not node.is_leaf
        }
        subsets = (
            subset
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        subset_values = {
            frozenset(subset): compute_expected_value(root, subset)
            for subset in subsets
        }
        for subset, feature in product(subset_values, features):
            if feature not in subset:
                normalizer = len(features) * math.comb(len(features) - 1, len(subset))
                contributions[feature] += (
                    subset_values[subset | {feature}] - subset_values[subset]
                ) / normalizer
    return contributions


def test_forest_routes_threshold_values_nulls_and_unknown_features():
    samples = np.array([[5, 0, 0], [4.9, 0.9, 0], [1, 1, 0], [np.nan, np.nan, 0]])
    assert Forest(NODES, FEATURE_NAMES).margins(samples).tolist() == [
        2.25,
        -0.75,
        -2.75,
        0.75,
    ]
    assert Forest(NODES, ["b"]).margins(np.array([[0.0], [9.0]])).tolist() == [
        -0.75,
        0.75,
    ]


def test_shapley_values_match_brute_force(spark):
    samples = {
        str(sample): list(sample)
        for sample in product([None, 1.0, 2.0, 5.0], [None, 0.0, 1.0], [7.0])
    }
    features_df = create_small_df(
        spark,
        ((customer_id, 0, sample) for customer_id, sample in samples.items()),
        ROWS,
    )
    attributions = shapley.explain(features_df, Forest(NODES, FEATURE_NAMES)).collect()
    assert len(attributions) == len(samples) * len(FEATURE_NAMES)
    for row in attributions:
        expected = brute_force_shapley(
            NODES, dict(zip(FEATURE_NAMES, samples[row.customer_id], strict=True))
        )
        assert (row.contribution, row.base_value) == pytest.approx(
            (expected[row.feature], 0.55), abs=1e-12
        )


@pytest.fixture(scope="module")
def explained_portfolio(spark, dirty_data):
    connection = connect_duckdb(dirty_data)
    customers = {
        row["customer_id"]: row
        for row in fetch_reference_records(connection, "model_matrix")
    }
    for score in fetch_reference_records(connection, "champion_batch_scores"):
        customers[score["customer_id"]] |= score | {"contributions": {}}
    for row in collect_records(queries.tree_attribution(spark, dirty_data)):
        customers[row["customer_id"]]["contributions"][row["feature"]] = row[
            "contribution"
        ]
        customers[row["customer_id"]]["base_value"] = row["base_value"]
    nodes_sql = f"SELECT * EXCLUDE (model_id) FROM model_nodes WHERE model_id = '{score['model_id']}'"
    return list(customers.values()), [
        Node(**row) for row in fetch_sql_records(connection, nodes_sql)
    ]


def test_unused_feature_has_zero_permutation_importance(spark, monkeypatch):
    monkeypatch.setattr(importance, "RING_SIZE", 100)
    features_df = create_small_df(
        spark, ((f"c{i}", int(i % 10 >= 5), [i % 10, 0, i]) for i in range(1000)), ROWS
    )
    importances = index_by_key(
        importance.compute_permutation_importance(
            features_df, Forest(NODES, FEATURE_NAMES)
        ),
        "feature",
    )
    assert importances["unused"]["auc_drop"] == 0 and importances["a"][
        "auc_drop"
    ] == pytest.approx(0.5, abs=0.06)


def test_swap_sets_are_empty_without_challengers(spark):
    assert (
        compute_swap_sets(
            create_small_df(spark, [("c1", 1, [9, 0, 0])], ROWS),
            Forest(NODES, FEATURE_NAMES),
            {},
        ).collect()
        == []
    )


def test_watchlist_is_consistent_with_scores_flags_and_attributions(spark, dirty_data):
    connection = connect_duckdb(dirty_data)
    mart = {
        row["customer_id"]: row
        for row in fetch_reference_records(connection, "mart_portfolio")
    }
    flags = {
        row["customer_id"]: row
        for row in fetch_reference_records(connection, "early_warning_flags")
    }
    scores = index_by_key(queries.champion_batch_scores(spark, dirty_data))
    signals = index_by_key(
        queries.early_warning_signal_ranking(spark, dirty_data), "feature"
    )
    contributions = {
        row[:2]: round(row.contribution, 6)
        for row in queries.tree_attribution(spark, dirty_data).collect()
    }

    watchlist = (
        queries.early_warning_watchlist(spark, dirty_data)
        .orderBy("watch_rank")
        .collect()
    )
    flagged_ids = {
        customer_id
        for customer_id, row in scores.items()
        if row["predicted"] or customer_id in flags
    }
    at_risk_ids = {
        customer_id
        for customer_id in flagged_ids
        if not mart[customer_id]["is_delinquent"]
    }
    assert {row.customer_id for row in watchlist} == at_risk_ids and watchlist[
        -1
    ].watch_rank == len(watchlist) == len(at_risk_ids)
    sort_keys = [
        (row.expected_loss is None, -round(row.expected_loss or 0, 6), row.customer_id)
        for row in watchlist
    ]
    assert sort_keys == sorted(sort_keys)
    for customer_id, _, _, probability, low_cash_flow, _, loss, reasons in watchlist:
        amount = mart[customer_id]["loan_amount"]
        assert probability == scores[customer_id]["probability"]
        assert loss == (amount and pytest.approx(probability * 0.4 * amount))
        assert low_cash_flow == (
            customer_id in flags and flags[customer_id]["low_cash_flow"]
        )
        assert reasons == [
            feature
            for neg_contribution, feature in sorted(
                (-contributions[customer_id, feature], feature) for feature in signals
            )
            if neg_contribution < 0
        ]


def test_backtest_uses_point_in_time_features_as_of_quarter_start(spark):
    root = Node(1, 0, 0, False, "avg_cash_flow_ratio", 0.9, 2, 3, 3, 0.0, 1.0, 2.0)
    model = Forest([root, Node.leaf(2, 0, 1, 1.0, 1.0), Node.leaf(3, 0, 1, -1.0, 1.0)])
    april = datetime(2025, 4, 1)
    july = datetime(2025, 7, 1)
    events = make_events(
        spark,
        [
            application(customer_id=customer_id)
            for customer_id in ("seen", "unseen", "calm")
        ]
        + [application(customer_id="new", ts=april)],
        [
            repayment(customer_id=customer_id, ts=april, days_past_due=31)
            for customer_id in ("seen", "new")
        ]
        * 2
        + [repayment(ts=july)],
        [
            signal(event_id=customer_id, customer_id=customer_id, cash_flow_ratio=0.5)
            for customer_id in ("seen", "unseen")
        ],
    )
    arrivals_df = make_input_df(
        spark, "signal_arrivals", [{"event_id": "unseen", "arrived_at": april}]
    )
    assert sorted(backtest_by_quarter(events, arrivals_df, "m", model).collect()) == [
        ("2025-Q2", "m", 3, 1, 1, 1, 1, 1, 1),
        ("2025-Q3", "m", 2, 0, 1, 0, 0, 0, None),
    ]


def make_decision_stump(feature: str, threshold: float) -> Forest:
    root = Node(1, 0, 0, False, feature, threshold, 2, 3, 2, 0.0, 1.0, 2.0)
    return Forest([root, Node.leaf(2, 0, 1, -1.0, 1.0), Node.leaf(3, 0, 1, 1.0, 1.0)])


def test_backtest_skips_duplicates_null_ids_and_unknown_loans_and_spans_empty_quarters(
    spark,
):
    underpayment = {"amount_paid": 400.0}
    july = datetime(2025, 7, 1)
    applications = [
        application(customer_id=customer_id)
        for customer_id in ("replayed", "no loan", None)
    ]
    repayments = [
        *[repayment(customer_id="replayed", **underpayment)] * 9,
        repayment(customer_id="replayed"),
        repayment(customer_id="no loan", **underpayment),
        repayment(customer_id="no loan", loan_id=None),
        repayment(customer_id="applies later", **underpayment),
        repayment(customer_id=None, ts=july, days_past_due=90),
        repayment(customer_id="no loan", ts=datetime(2026, 1, 1), days_past_due=31),
        repayment(customer_id="replayed", ts=datetime(2026, 4, 1), days_past_due=None),
    ]
    events = make_events(
        spark,
        [*applications, application(customer_id="applies later", ts=july)],
        repayments,
    )
    arrivals_df = make_input_df(spark, "signal_arrivals", [])
    model = make_decision_stump("avg_shortfall_per_emi", 500.0)
    assert sorted(backtest_by_quarter(events, arrivals_df, "m", model).collect()) == [
        ("2025-Q3", "m", 2, 0, 1, 0, 0, 0, None),
        ("2026-Q1", "m", 3, 1, 2, 1, 0.5, 1, 0.75),
        ("2026-Q2", "m", 2, 0, 1, 0, 0, 0, None),
    ]
    assert backtest_by_quarter(
        make_events(spark, applications), arrivals_df, "m", model
    ).isEmpty()


def test_backtest_does_not_shuffle_after_exploding_quarters(spark, monkeypatch):
    mock_materialize = Mock(side_effect=lambda df: df)
    monkeypatch.setattr(backtest, "materialize", mock_materialize)
    events = make_events(
        spark,
        [application()],
        [repayment(), repayment(ts=datetime(2025, 7, 1))],
        [signal()],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        backtest_by_quarter(
            events,
            make_input_df(spark, "signal_arrivals", []),
            "m",
            make_decision_stump("income_k", 1.0),
        )
        _, _, pre_explode_plan = (
            plan := get_physical_plan(mock_materialize.call_args.args[0])
        ).rpartition("Generate")
    assert pre_explode_plan.count("Exchange") == plan.count("Exchange") > 0
