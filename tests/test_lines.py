from datetime import datetime

import pytest

from creditloom.lake.lines import (
    select_valid_events,
    validate_lines,
    parse_lines_permissive,
)
from creditloom.sources.schemas import REPAYMENTS
from tests.support import (
    index_by_key,
    make_input_df,
    json_line,
    get_physical_plan,
    repayment,
    session_settings,
    topic_lines,
)

VALID_LINE = json_line(repayment())


def make_repayment_line(**fields) -> str:
    return json_line(repayment(**fields))


# Synthetic lines, most deliberately corrupted, paired with the expected rejection reason (None if valid).
VALIDATION_CASES = [
    (VALID_LINE, None),
    (f"  {VALID_LINE} \r", None),
    (make_repayment_line(emi_amount="12.5", days_past_due="-3"), None),
    (make_repayment_line(emi_amount=7, amount_paid=1e21), None),
    (
        make_repayment_line(
            extra={"days_past_due": "x", "note": "y" * 40_000}, corrupt="no"
        ),
        None,
    ),
    (make_repayment_line(loan_id="", seal={"forged": 1}), None),
    (make_repayment_line(emi_amount=".5", amount_paid="+5.0"), None),
    (VALID_LINE[:40], "malformed"),
    (VALID_LINE[:-1], "malformed"),
    (VALID_LINE + VALID_LINE, "malformed"),
    (f"{VALID_LINE},{VALID_LINE}", "malformed"),
    (f"{VALID_LINE} trailing", "malformed"),
    (VALID_LINE + "]}", "malformed"),
    (VALID_LINE + '], "x": [1', "malformed"),
    (VALID_LINE + '], "closed": true} junk', "malformed"),
    (VALID_LINE + ', {"seal": ""}]', "malformed"),
    *((f"{VALID_LINE}, {value}", "malformed") for value in ("5", "null", "[]", '""')),
    *((f"{value}, {VALID_LINE}", "malformed") for value in ("5", "null", "[]", '""')),
    (f"[{VALID_LINE}]", "malformed"),
    (VALID_LINE.replace('"', "'"), "malformed"),
    (make_repayment_line(emi_amount=float("nan")), "malformed"),
    ("null", "malformed"),
    ("42", "malformed"),
    ('""', "malformed"),
    ("{}", "missing_field"),
    (make_repayment_line(customer_id=None), "missing_field"),
    (
        make_repayment_line(
            emi_amount=None, days_past_due="few", payment_mode="barter"
        ),
        "missing_field",
    ),
    (VALID_LINE.replace("loan_id", "LOAN_ID"), "missing_field"),
    (make_repayment_line(days_past_due="few", payment_mode="barter"), "bad_type"),
    *(
        (make_repayment_line(days_past_due=value), "bad_type")
        for value in (3.0, "+3", " 3", "3\n", 2**63, True, [3])
    ),
    *(
        (make_repayment_line(emi_amount=value), "bad_type")
        for value in ("1,000.5", "", "NaN", "Infinity", "1e999", "1d", "0x1p3")
    ),
    *((make_repayment_line(is_partial=value), "bad_type") for value in ("true", 1)),
    *(
        (make_repayment_line(loan_id=value), "bad_type")
        for value in (7, False, {"id": "l1"})
    ),
    *(
        (make_repayment_line(ts=value), "bad_type")
        for value in ("2025-03-01", "2025-02-30T10:00:00", "2025-03-01T10:00:00+25:00")
    ),
    *(
        (make_repayment_line(ts=value), "bad_type")
        for value in ("2025-03-01T", "2025-03-01T10:", "20250301T1061", "2025-03-01T1")
    ),
    *(
        (make_repayment_line(payment_mode=value), "bad_value")
        for value in ("UPI", "upi ", "")
    ),
    (make_repayment_line(event_type="loan_application"), "bad_value"),
]


def make_lines_df(spark, texts, topic=REPAYMENTS.name):
    return make_input_df(spark, "topic_lines", topic_lines(topic, texts, first_id=0))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_reports_first_applicable_rejection_reason(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = index_by_key(
            validate_lines(
                make_lines_df(spark, (text for text, _ in VALIDATION_CASES)), REPAYMENTS
            ),
            "line_id",
        )
    for line_id, (text, reason) in enumerate(VALIDATION_CASES):
        assert (results[line_id]["reason"], results[line_id]["line_text"]) == (
            reason,
            text if reason else None,
        ), text


def test_blank_lines_and_other_topics_are_skipped(spark):
    lines_df = make_lines_df(spark, ["", " \t\r"]).union(
        make_lines_df(spark, [VALID_LINE], topic="Repayments")
    )
    assert validate_lines(lines_df, REPAYMENTS).isEmpty()


def test_timestamps_convert_to_utc_regardless_of_session_timezone(spark):
    expected = {
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-03-01T10:00:00Z": datetime(2025, 3, 1, 10),
        "2025-01-01T02:00:00.5+05:30": datetime(2024, 12, 31, 20, 30, 0, 500_000),
        "2025-03-01T23:00:00-0800": datetime(2025, 3, 2, 7),
        "2025-03-01T10:00": datetime(2025, 3, 1, 10),
        "20250301T100000Z": datetime(2025, 3, 1, 10),
        "2025-03-01T10+02": datetime(2025, 3, 1, 8),
        "20250301T101112,25-0130": datetime(2025, 3, 1, 11, 41, 12, 250_000),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        results = index_by_key(
            validate_lines(
                make_lines_df(
                    spark, (make_repayment_line(ts=text) for text in expected)
                ),
                REPAYMENTS,
            ),
            "line_id",
        )
    assert [results[line_id]["ts"] for line_id in range(len(expected))] == list(
        expected.values()
    )


def test_permissive_parsing_keeps_parseable_values_and_reports_bad_fields(spark):
    # Both invalid lines are synthetic test data.
    invalid_line = make_repayment_line(
        ts=None,
        loan_id=None,
        emi_amount="n/a",
        amount_paid="9.5",
        payment_mode="barter",
    )
    (row,) = parse_lines_permissive(
        make_lines_df(spark, [invalid_line, "not json"]), REPAYMENTS
    ).collect()
    assert (row.missing_fields, row.unreadable_fields) == (
        ["loan_id", "ts"],
        ["emi_amount"],
    )
    assert (row.emi_amount, row.amount_paid, row.payment_mode) == (None, 9.5, "barter")


def test_each_line_is_parsed_once(spark):
    assert (
        get_physical_plan(
            select_valid_events(
                validate_lines(make_lines_df(spark, [VALID_LINE]), REPAYMENTS),
                REPAYMENTS,
            )
        ).count("from_json")
        == 1
    )
