"""Test the distributed operators against single-machine reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.operators import bloom, joins
from creditloom.operators.auc import approximate_auc, exact_auc
from creditloom.operators.ordering import with_row_index, with_running_totals
from creditloom.operators.quantiles import summarize
from tests.support import index_by_key, pairwise_auc, session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_grouped_df(spark, groups: dict[str, dict[str, np.ndarray]]):
    tables = []
    for name, data in groups.items():
        table = pa.table(
            {
                column: pa.array(values, from_pandas=True)
                for column, values in data.items()
            }
        )
        tables.append(table.append_column("name", pa.repeat(name, len(table))))
    return spark.createDataFrame(pa.concat_tables(tables)).repartition(5)


def test_row_index_is_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS kind")
    indexed_df = with_row_index(df, ["kind", F.desc("id")], "place")
    assert indexed_df.rdd.getNumPartitions() > 1
    sorted_ids = sorted(range(5000), key=lambda row_id: (row_id % 3, -row_id))
    assert {row.place: row.id for row in indexed_df.collect()} == dict(
        enumerate(sorted_ids)
    )
    assert with_row_index(df.where("id < 0"), ["id"], "place").count() == 0


def test_running_totals_match_window_with_skewed_and_null_keys(spark):
    kind_expr = "IF(id % 5 = 0, NULL, IF(id % 50 = 1, 'rare', 'hot')) AS kind"
    df = spark.range(6000).selectExpr(kind_expr, "id", "id % 7 AS n")
    window_exprs = (
        "sum(n) OVER (PARTITION BY kind ORDER BY id DESC)",
        "sum(n) OVER (PARTITION BY kind)",
    )
    expected_df = df.selectExpr("*", *window_exprs)
    assert set(with_running_totals(df, "kind", F.desc("id"), ["n"]).collect()) == set(
        expected_df.collect()
    )


@pytest.mark.parametrize("small_group", [0, 10**6], ids=["bracketed", "in one task"])
def test_quantiles_are_exact(spark, small_group):
    rng = np.random.default_rng(1)
    samples = {
        "smooth": rng.lognormal(size=90_002),
        "a third tied": np.concatenate([np.zeros(20_000), rng.normal(size=40_000)]),
        "two values": np.repeat([1.0, 9.0], 25_000),
        "gaps": np.array([4.0, np.nan, 1.0, 2.5, 10.0]),
        "single": np.array([-3.0]),
        "nothing": np.array([np.nan]),
    }
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = make_grouped_df(
        spark, {name: {"value": sample} for name, sample in samples.items()}
    )
    summary = index_by_key(summarize(df, "name", probabilities, small_group), "name")
    assert summary.pop("nothing")["quantiles"] is None
    for name, stats in summary.items():
        assert stats["quantiles"] == pytest.approx(
            np.nanquantile(samples[name], probabilities), rel=1e-12
        ), name
        assert stats["mean_value"] == pytest.approx(np.nanmean(samples[name]))
    assert (
        summary["gaps"]["n_rows"],
        summary["gaps"]["n_values"],
        summary["single"]["std_value"],
    ) == (5, 4, None)


@pytest.fixture(scope="module")
def predictions():
    rng = np.random.default_rng(2)
    label = (rng.random(4000) < 0.3).astype(int)
    score = rng.normal(size=4000) + label
    return {
        "smooth": {"score": score, "label": label},
        "coarse": {"score": score.round(), "label": label},
        "clustered": {"score": 0.5 + score * 1e-12, "label": label},
        "constant": {"score": np.full(4000, 0.5), "label": label},
        "tiny": {"score": score[:7], "label": np.array([0, 1, 0, 1, 1, 0, 0])},
        "one class": {"score": score[:50], "label": np.zeros(50, dtype=int)},
    }


@pytest.mark.parametrize(
    ("measure", "error"),
    [
        (exact_auc, 1e-12),
        (lambda *args: exact_auc(*args, largest_group=4000), 1e-12),
        (approximate_auc, 0.0012),
    ],
    ids=["by ranges", "in one task", "sketched"],
)
def test_auc_matches_pairwise_reference(spark, predictions, measure, error):
    actual = index_by_key(
        measure(make_grouped_df(spark, predictions), ["name"]), "name"
    )
    for name, data in predictions.items():
        assert actual[name]["auc"] == pytest.approx(
            pairwise_auc(data["score"], data["label"]), abs=error
        ), name
        assert (actual[name]["positives"], actual[name]["negatives"]) == (
            data["label"].sum(),
            (1 - data["label"]).sum(),
        )


def test_lookup_join_distributes_hot_keys_and_matches_left_join(spark):
    skewed_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS payload")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = (
            joins.lookup_join(skewed_df, lookup_df, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert {row[:3] for row in joined} == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert len(joined) == 24_000
    assert np.bincount([row.task for row in joined]).max() < 8000


def test_fits_broadcast_checks_key_size_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(spark.range(10).selectExpr("string(id) AS key"))
    assert not joins.fits_broadcast(
        spark.range(1).selectExpr("repeat('x', 1000) AS key")
    )


@pytest.mark.parametrize(
    ("max_words", "most_strangers"), [(bloom.MAX_WORDS, 0.007), (625, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    filtered_df = bloom.BloomFilter(spark.range(10_000)).sieve(spark.range(110_000))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < most_strangers * 100_000
