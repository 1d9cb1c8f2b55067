from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom import functions
from creditloom.functions import literal


def evaluate_exprs(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125 - 1e-12: 0.13,
        0.1249: 0.12,
        0.0: 0.0,
        1e300: 1e300,
    }
    assert evaluate_exprs(
        spark, [functions.rounded(literal(value), 2) for value in expected]
    ) == list(expected.values())


def test_threshold_comparisons_tolerate_float_error(spark):
    just_below = literal(1 - 1e-12)
    just_above = literal(1 + 1e-12)
    predicates = [
        functions.below(just_below, 1),
        functions.at_least(just_below, 1),
        functions.above(just_above, 1),
    ]
    assert evaluate_exprs(spark, predicates) == [False, True, False]


def test_iso_date_parses_only_valid_complete_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-3-1",
        "2025",
        "2025-03-01T10:00",
        " 2025-03-01",
        "2025-03-01\n",
        "",
    ]
    assert (
        evaluate_exprs(spark, [functions.iso_date(literal(text)) for text in texts])
        == [date(2024, 2, 29)] + [None] * 7
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        min_size=20,
        max_size=20,
    )
)
def test_literals_round_trip(spark, values):
    values += ["it's", "back\\slash", "${spark.master}"]
    assert evaluate_exprs(spark, map(literal, values)) == values


def test_random_unit_is_uniform_and_uncorrelated_across_salts(spark):
    rand_a, rand_b = (functions.random_unit("id", salt) for salt in ("one", "other"))
    stats_df = spark.range(50_000).selectExpr(
        f"min({rand_a})",
        f"max({rand_a})",
        f"avg({rand_a})",
        f"corr({rand_a}, {rand_b})",
    )
    min_value, max_value, mean, correlation = stats_df.first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.015)
