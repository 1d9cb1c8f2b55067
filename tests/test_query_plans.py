"""Test the physical plan invariants that the jobs rely on to scale."""

import re

import pytest

from creditloom.catalog import discover_queries
from tests.support import get_physical_plan, session_settings

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, tiny_data):
    """Yield a function returning a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield lambda name: get_physical_plan(QUERIES[name](spark, tiny_data))


@pytest.mark.parametrize(
    "name",
    ["mart_portfolio", "model_matrix", "champion_batch_scores", "tree_attribution"],
)
def test_plan_has_exactly_one_shuffle_per_topic(plan, name):
    assert plan(name).count("Exchange") == plan(name).count("FileScan") == 3


def test_online_store_read_uses_one_shuffle(plan):
    physical_plan = plan("stream_online_store")
    assert (
        physical_plan.count("Exchange"),
        physical_plan.count("Sort "),
        physical_plan.count("FileScan"),
    ) == (1, 1, 2)


@pytest.mark.parametrize("name", ["fact_repayments", "cast_application_lines"])
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_report_prunes_unused_tables_and_columns(plan):
    applications_schema, repayments_schema = re.findall(
        r"ReadSchema: struct<(.*)>", plan("segment_by_grade")
    )
    assert repayments_schema == "customer_id:string,days_past_due:bigint"
    assert (
        "event_id" not in applications_schema
        and "employment_type" not in applications_schema
    )


@pytest.mark.parametrize(
    "name",
    ["champion_challenger_swap", "score_cutoff_policy", "early_warning_signal_ranking"],
)
def test_python_udfs_run_in_single_arrow_pass(plan, name):
    assert plan(name).count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name",
    [
        "early_warning_backtest",
        "policy_sweep",
        "model_metrics",
        "model_threshold_sweep",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_or_single_partition(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan(name))


@pytest.mark.parametrize("name", ["mart_orphan_events", "cohort_vintage_curves"])
def test_partial_aggregation_precedes_every_shuffle_by_customer(plan, name):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(customer_id.*\n(.*)", plan(name)
    )
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)
