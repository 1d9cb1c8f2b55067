from datetime import date, datetime
from pathlib import Path

from creditloom.lake import conformance, loading, profile, queries
from creditloom.lake.lines import parse_valid_events
from creditloom.sources.inputs import read_events
from creditloom.sources.schemas import APPLICATIONS, REPAYMENTS
from tests.support import (
    application,
    index_by_key,
    connect_duckdb,
    counting_jobs,
    fetch_reference_records,
    make_events,
    make_input_df,
    json_line,
    repayment,
    topic_lines,
)


def test_valid_and_quarantined_counts_reconcile(spark, workspace):
    invalid_event = application(risk_grade="a", age=None, city_tier=None)
    conformance.append_or_quarantine_events(
        workspace, make_events(spark, [application(), invalid_event, invalid_event])
    )
    (quarantined,) = conformance.read_quarantined_events(workspace).collect()
    assert (quarantined.copies, quarantined.violations) == (
        2,
        ["domain:risk_grade", "null:age", "null:city_tier"],
    )
    assert workspace.lake(APPLICATIONS).read().count() == 1
    assert list(
        Path(workspace.lake(APPLICATIONS).path).glob("*/year=2025/month=03/*.parquet")
    )


def test_merge_moves_corrected_event_to_new_partition_and_is_idempotent(
    spark, workspace
):
    target_only, corrected, unchanged, new = (
        repayment(event_id=event_id)
        for event_id in ("kept", "corrected", "same", "new")
    )
    target = loading.get_current_events_table(workspace, REPAYMENTS)
    target.replace(
        loading.with_partition_columns(
            make_input_df(spark, "repayments", [target_only, corrected, unchanged])
        )
    )
    upserts = [
        corrected | {"amount_paid": 1.0},
        corrected | {"ts": datetime(2026, 1, 5)},
        unchanged,
        new,
    ]
    lines_df = make_input_df(
        spark, "topic_lines", topic_lines("repayments", map(json_line, upserts))
    )
    events_df = loading.get_latest_events(
        parse_valid_events(lines_df, REPAYMENTS), REPAYMENTS
    )

    actions = dict(loading.merge_events(target, events_df).collect())
    assert actions == {"corrected": "updated", "same": "unchanged", "new": "inserted"}
    merged = index_by_key(target.read(), "event_id")
    assert merged["corrected"] == upserts[1] | {"year": "2026", "month": "01"}
    assert set(dict(loading.merge_events(target, events_df).collect()).values()) == {
        "unchanged"
    }
    assert index_by_key(target.read(), "event_id") == merged


def test_version_history_matches_snapshots_and_backfill_resumes(spark, workspace):
    q2_lines = topic_lines(
        "repayments", [json_line(repayment())] * 2, delivered=date(2025, 4, 1)
    )
    q4_texts = map(
        json_line, [repayment(ts=datetime(2025, 1, 1)), repayment(customer_id="c2")]
    )
    q4_lines = topic_lines(
        "repayments", q4_texts, first_id=10, delivered=date(2025, 12, 31)
    )
    for lines in (q2_lines, q2_lines + q4_lines):
        loading.load_by_quarter(
            workspace, REPAYMENTS, make_input_df(spark, "topic_lines", lines)
        )

    workspace.lake(REPAYMENTS).compact()
    for batch in ([], [repayment(customer_id="c3")]):
        loading.append_events(
            workspace, REPAYMENTS, make_input_df(spark, "repayments", batch)
        )

    history = index_by_key(profile.version_history(workspace), "table_version")
    changes = [
        (history[version]["note"], history[version]["rows_added"])
        for version in sorted(history)
    ]
    assert changes == [
        ("2025-Q2", 2),
        ("2025-Q4", 2),
        ("compaction", 0),
        ("", 0),
        ("", 1),
    ]
    for version, entry in history.items():
        snapshot_df = workspace.lake(REPAYMENTS).read(version)
        expected = snapshot_df.selectExpr(
            "count(*)", "count(DISTINCT customer_id)", "max(ts)"
        ).first()
        assert (entry["row_count"], entry["customers"], entry["last_ts"]) == expected


def test_active_customer_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, dirty_data
):
    customers_by_group: dict[tuple, list] = {}
    for event in fetch_reference_records(connect_duckdb(dirty_data), "all_events"):
        for topic in (event["topic"], "all"):
            for month in (f"{event['ts']:%Y-%m}", "all"):
                customers_by_group.setdefault((topic, month), []).append(
                    event["customer_id"]
                )
    actual = {
        row[:2]: row[2:]
        for row in queries.lake_active_customers_approx(spark, dirty_data).collect()
    }
    assert actual.keys() == customers_by_group.keys()
    for key, (row_count, estimate) in actual.items():
        exact_count = len(set(customers_by_group[key]) - {None})
        assert row_count == len(customers_by_group[key]) and abs(
            estimate - exact_count
        ) <= max(0.05 * exact_count, 2)

    duplicated = read_events(spark, dirty_data).map(lambda df, _: df.union(df))
    assert all(
        row.approx_customers == actual[row[:2]][1]
        for row in profile.estimate_active_customers(duplicated).collect()
    )


def test_table_stats_run_no_spark_jobs(spark, workspace):
    # The null, blank and corrupt lines are synthetic test data.
    texts = [*[json_line(repayment())] * 2, None, "", "not json"]
    loading.append_events(
        workspace,
        REPAYMENTS,
        make_input_df(spark, "repayments", [repayment(customer_id=None)]),
    )
    loading.land_lines(
        workspace,
        REPAYMENTS,
        make_input_df(spark, "topic_lines", topic_lines("repayments", texts)),
    )
    with counting_jobs(spark) as job_ids:
        (stats,) = profile.table_stats(workspace, [REPAYMENTS]).collect()
    assert stats == (
        "repayments",
        1,
        ["line_id", *REPAYMENTS.columns, "year", "month"],
        3,
        1,
    )
    assert not job_ids
