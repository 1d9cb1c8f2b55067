from collections import Counter

import numpy as np
import pytest

from creditloom.preparation import matrix, splits
from creditloom.preparation.matrix import MODEL_FEATURES
from creditloom.session import create_small_df
from tests.support import index_by_key, connect_duckdb, fetch_reference_records

TRAINING_SCHEMA = "customer_id string, is_delinquent int, features array<double>"


@pytest.fixture(scope="module")
def connection(dirty_data):
    return connect_duckdb(dirty_data)


@pytest.fixture(scope="module")
def vectors(connection) -> dict[str, np.ndarray]:
    complete_rows = (
        row
        for row in fetch_reference_records(connection, "model_matrix")
        if row["is_complete"]
    )
    return {
        row["customer_id"]: np.array([row[name] for name in MODEL_FEATURES])
        for row in complete_rows
    }


def test_nulls_are_imputed_by_feature_type_and_null_counts_match(spark):
    feature_exprs = dict.fromkeys(MODEL_FEATURES, "double(id * id)") | {
        "stress_score": "double(nullif(id * id, 0))",
        "missed_bills": "nullif(id + 1, 1)",
        "income_k": "double(nullif(id, 1))",
        "avg_balance": "double(NULL)",
    }
    features = (f"{expr} AS {name}" for name, expr in feature_exprs.items())
    master_df = spark.range(6).selectExpr(
        "string(nullif(id, 5)) AS customer_id", "0 AS is_delinquent", *features
    )
    imputed = index_by_key(matrix.model_matrix(master_df))
    assert (
        imputed["0"]["stress_score"],
        imputed["0"]["missed_bills"],
        imputed["1"]["income_k"],
    ) == (6.5, 0, None)
    null_counts = dict(
        matrix.count_feature_nulls(master_df).select("feature", "nulls_after").collect()
    )
    assert null_counts == {
        name: sum(row[name] is None for row in imputed.values())
        for name in MODEL_FEATURES
    }


@pytest.mark.usefixtures("many_partitions")
def test_stratified_split_is_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(3011).selectExpr(
        "format_string('c%05d', id) AS customer_id", "int(id < 703) AS is_delinquent"
    )
    assignments = splits.stratified_split(df).collect()
    sizes = Counter(row[1:] for row in assignments)
    assert sizes == {
        (1, "test"): 141,
        (1, "train"): 562,
        (0, "test"): 462,
        (0, "train"): 1846,
    }
    assert np.mean(
        [int(row.customer_id[1:]) for row in assignments if row.split == "test"]
    ) == pytest.approx(1505, abs=100)
    assert set(splits.stratified_split(df.repartition(7)).collect()) == set(assignments)


def test_time_aware_split_assigns_same_date_to_same_split(spark):
    dates = ["2025-01-01"] * 7 + ["2025-02-01"] * 2 + ["2025-03-01", "2025-02-30", None]
    df = create_small_df(
        spark, enumerate(dates), "customer_id int, origination_date string"
    )
    assignments = splits.time_aware_split(df).collect()
    assert [row.customer_id for row in assignments if row.split == "test"] == [9]
    assert {
        row[-2:]
        for row in splits.time_aware_split(df.filter("customer_id > 9")).collect()
    } == {(None, "train")}
