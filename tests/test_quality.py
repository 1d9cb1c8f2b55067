import math
from datetime import datetime

import pytest
from creditloom.functions import columns
from creditloom.quality import drift, queries
from creditloom.quality.gate import CHECK_SUITES
from creditloom.warehouse.tables import mart_portfolio
from tests.support import application, index_by_key, append_input_file, make_input_df


def failed(suite: str, df) -> set[str]:
    return {
        check.check_name
        for check in CHECK_SUITES[suite](df).collect()
        if not check.passed
    }


def test_income_by_month_matches_known_values(spark):
    incomes = {1: [20_000.0, 40_000.0, None], 2: [6000.0], 4: [600_000.0]}
    applications = [
        application(ts=datetime(2025, month, 9), income_monthly=income)
        for month in incomes
        for income in incomes[month]
    ]
    assert sorted(
        drift.income_by_month(
            make_input_df(spark, "loan_applications", applications + applications[:1])
        ).collect()
    ) == [
        ("2025-01", 3, 2, 30, True, None),
        ("2025-02", 1, 1, 6, False, 0.2),
        ("2025-04", 1, 1, 600, False, None),
    ]


def test_psi_detects_drift_from_constant_baseline(spark):
    features = {
        "code": "IF(id < 100, 5, 1)",
        "flag": "int(id < 105)",
        "steady": "id % 4",
    }
    df = spark.range(200).select(*columns(features, is_later="id >= 100"))
    actual = index_by_key(drift.compute_psi(df, list(features)), "feature")
    assert (
        actual["code"]["psi"] == pytest.approx(2 * 100 / 101 * math.log(100.5 / 0.5))
        and actual["steady"]["psi"] == 0
    )
    assert [actual[name]["verdict"] for name in features] == [
        "shifted",
        "shifted",
        "stable",
    ]


def test_increased_null_rate_is_flagged_as_drift(spark, tmp_path):
    overrides = {"origination_date": "2026-01-01", "income_monthly": None}
    applications = [
        application(customer_id=f"c{i}", **(overrides if i < 20 else {}))
        for i in range(100)
    ]
    for table_name, rows in (
        ("loan_applications", applications),
        ("repayments", []),
        ("behavioral_signals", []),
    ):
        append_input_file(spark, tmp_path, table_name, rows)
    drifted_df = (
        queries.feature_drift(spark, str(tmp_path))
        .filter("verdict <> 'stable'")
        .drop("psi")
    )
    assert drifted_df.collect() == [("income_k", 80, 20, "shifted")]
