import json

import pytest

from creditloom.catalog import discover_queries
from creditloom.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_workflow(run, workspace, tiny_data):
    root = workspace.root
    assert "total_customers" in run("warehouse", root, "--data-dir", tiny_data)
    run("features", root, status=1)
    run("train", root, status=1)
    assert "Prime — Expand" in run("findings", root)
    assert "net_credit_loss_rate" in run(
        "policy", root, "--bar", "E", "--min-tenure", 6
    )

    customer_id = workspace.mart().read().first().customer_id
    assert (
        len(
            json.loads(
                run("lookup", root, customer_id, "--groups", "acquisition_features")
            )
        )
        == 7
    )
    run("publish", root)
    assert len(run("fetch", root, customer_id, "nobody").splitlines()) == 3

    run("adopt", root, tiny_data)
    run("promote", root, "delinquency_scorer_v3")
    assert "delinquency_scorer_v3" in run("score", root)
    assert "expected_loss" in run("watchlist", root)
    assert "low_cash_flow" in run("stream", root, "alerts", tiny_data)


def test_lists_and_runs_named_queries(spark, run, tiny_data, tmp_path):
    assert [line.split(":")[0] for line in run("queries").splitlines()] == list(
        discover_queries()
    )
    run("query", "policy_what_if", tiny_data, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
