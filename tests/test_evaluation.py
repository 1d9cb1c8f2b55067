import pytest

from creditloom.evaluation import metrics, queries
from tests.support import (
    index_by_key,
    connect_duckdb,
    fetch_reference_records,
    make_input_df,
)


def make_predictions_df(spark, *pairs):
    return make_input_df(
        spark,
        "model_scores",
        ({"model_id": "m", "probability": p, "outcome": y} for p, y in pairs),
    )


def test_model_metrics_match_known_values(spark):
    predictions_df = make_predictions_df(
        spark,
        (0.9, 1),
        (0.5, 1),
        (0.5, 0),
        (0.6, 0),
        (0.1, 0),
        (None, 1),
        (0.9, None),
        (0.9, 2),
    )
    assert metrics.model_metrics(predictions_df).collect() == [
        ("m", 5, 2, 0.75, 0.5, 0.5, 0.5, 0.5)
    ]


def test_single_class_has_null_auc_and_full_classification_report(spark):
    predictions_df = make_predictions_df(spark, (0.2, 0), (0.3, 0))
    assert metrics.model_metrics(predictions_df).collect() == [
        ("m", 2, 0, None, None, 0, 0, 0)
    ]
    report = index_by_key(metrics.classification_report(predictions_df), "report_row")
    expected = {"Good": 1, "Bad": 0, "accuracy": 1, "macro avg": 0.5, "weighted avg": 1}
    assert {label: row["f1"] for label, row in report.items()} == expected


def test_approximate_auc_is_within_error_bound(spark, dirty_data):
    exact = {
        row["model_id"]: row
        for row in fetch_reference_records(connect_duckdb(dirty_data), "model_metrics")
    }
    estimated = index_by_key(queries.model_auc_approx(spark, dirty_data), "model_id")
    assert estimated.keys() == exact.keys()
    for model_id, row in estimated.items():
        assert (row["rows_used"], row["positives"]) == (
            exact[model_id]["rows_used"],
            exact[model_id]["positives"],
        )
        assert row["approx_auc"] == pytest.approx(exact[model_id]["auc"], abs=0.0013)


def test_threshold_sweep_matches_known_values(spark):
    sweep_df = metrics.threshold_sweep(
        make_predictions_df(spark, (0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (None, 1))
    )
    assert sorted(sweep_df.drop("model_id").collect()) == [
        (0.1, 2, 2, 1, 1, 0.5),
        (0.5, 2, 1, 1, 0.5, 2 / 3),
        (0.9, 1, 0, 0.5, 0, 1),
    ]


def test_calibration_matches_known_values(spark):
    calibration_df = metrics.compute_calibration(
        make_predictions_df(
            spark, (0.25, 1), (0.25, 0), (0.0, 0), (1.0, 0), (0.5, None)
        )
    )
    assert sorted(calibration_df.drop("model_id").collect()) == [
        (0, 1, 0, 0, 0),
        (20, 2, 0.25, 0.5, 0.3125),
        (90, 1, 1, 0, 1),
    ]
