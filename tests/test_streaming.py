from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators import joins
from creditloom.session import create_small_df
from creditloom.sources import tails
from creditloom.sources.inputs import Events, read_events
from creditloom.sources.schemas import REPAYMENTS, TOPICS
from creditloom.sources.streams import replay_input, stream_input
from creditloom.sources.table import Table
from creditloom.streaming import ingestion, jobs
from creditloom.streaming.ingestion import (
    follow_files,
    ingest,
    make_table_line_source,
    topic_files,
)
from creditloom.streaming.runner import ROCKSDB_STATE_CONF
from creditloom.warehouse.tables import mart_portfolio
from tests.support import (
    application,
    assert_same_rows,
    append_input_file,
    make_input_df,
    json_line,
    collect_records,
    repayment,
    session_settings,
    signal,
    topic_lines,
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record each streaming query's input row count when it stops."""
    counts, original_stop = [], StreamingQuery.stop

    def spy_stop(query):
        counts.append(sum(progress.numInputRows for progress in query.recentProgress))
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", spy_stop)
    return counts


@contextmanager
def stopped(method: str, table_name: str, after_write: bool):
    """Inject a failure just before or after a table write and assert that the enclosed stream fails."""
    original_write = getattr(Table, method)

    def failing_write(table, *args):
        if table_name not in table.path or after_write:
            original_write(table, *args)
        if table_name in table.path:
            raise OSError("the machine is gone")

    expected_failure = pytest.raises(
        (StreamingQueryException, OSError), match="the machine is gone"
    )
    with pytest.MonkeyPatch.context() as patch, expected_failure:
        patch.setattr(Table, method, failing_write)
        yield


def test_ingests_topic_files_exactly_once_after_batch_failure(
    spark, workspace, tmp_path, caplog
):
    source = topic_files(str(tmp_path))
    line = json_line(repayment())
    # The blank and malformed lines are synthetic test data.
    (tmp_path / "repayments.jsonl").write_text(f"{line}\n\nnot json\n{line}\n")
    with stopped("append", "quarantine", after_write=False):
        ingest(workspace, source)
    assert workspace.lake(REPAYMENTS).version == 0

    stats = ingest(workspace, source)["repayments"]
    assert (stats.row_count, stats.rejected_lines, stats.table_version) == (2, 1, 0)
    assert "topic loan_applications is missing or empty" in caplog.text

    (tmp_path / "repayments-2.jsonl").write_text(f"{line}\n")
    assert [ingest(workspace, source)["repayments"].row_count for _ in range(2)] == [
        3,
        3,
    ]


def test_follow_files_ingests_complete_lines_incrementally(
    workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(tails, "TASK_BYTES", 700)
    monkeypatch.setattr(ingestion, "MAX_BATCH_BYTES", 2000)
    repayments = (repayment(loan_id=f"l{i}") for i in range(12))
    lines = [
        json_line(event).replace(",", ",\r").replace("c1", "cé") for event in repayments
    ]
    content = "".join(f"{line}\n" for line in lines).encode()
    line_size = len(lines[0].encode()) + 1
    file = tmp_path / "topic files" / "repayments.jsonl"
    file.parent.mkdir()

    def write_and_ingest_prefix(num_bytes: int) -> list[str]:
        file.write_bytes(content[:num_bytes])
        follow_files(workspace, str(file.parent), REPAYMENTS)
        return [
            row.loan_id
            for row in workspace.lake(REPAYMENTS).read().orderBy("line_id").collect()
        ]

    assert write_and_ingest_prefix(3 * line_size - 1) == ["l0", "l1"]
    with stopped("append", "lake", after_write=False):
        write_and_ingest_prefix(4 * line_size)
    assert write_and_ingest_prefix(len(content)) == [f"l{i}" for i in range(12)]
    assert workspace.rejected_lines(REPAYMENTS).read().isEmpty()
    with pytest.raises(ValueError, match="have been read"):
        write_and_ingest_prefix(line_size)


@pytest.mark.parametrize(
    "folders", [[], ["topic"]], ids=["mixed files", "topic folders"]
)
def test_ingest_reads_each_line_once(spark, workspace, tmp_path, rows_read, folders):
    events = zip(TOPICS, (application(), repayment(), signal()), strict=True)
    lines = [
        line
        for topic, event in events
        for line in topic_lines(topic.name, [json_line(event)] * 2)
    ]
    make_input_df(spark, "topic_lines", lines).write.partitionBy(folders).parquet(
        str(tmp_path / "topic_lines.parquet")
    )
    assert [
        stats.row_count
        for stats in ingest(workspace, make_table_line_source(tmp_path)).values()
    ] == [2, 2, 2]
    assert (
        ingest(workspace, make_table_line_source(tmp_path), [REPAYMENTS])[
            "repayments"
        ].row_count
        == 2
    )
    assert sum(rows_read) == 6


def test_dependent_writes_start_after_shared_lines_are_cached(
    spark, workspace, tmp_path, monkeypatch
):
    append_input_file(
        spark,
        tmp_path,
        "topic_lines",
        topic_lines("repayments", [json_line(repayment())]),
    )
    written_paths = set()
    written_before = {}
    original_append = Table.append

    def spy_append(table, *args):
        written_before[table.path] = set(written_paths)
        written_paths.add(original_append(table, *args).path)

    monkeypatch.setattr(Table, "append", spy_append)
    ingest(workspace, make_table_line_source(tmp_path))
    first_path, *other_paths = (workspace.lake(topic).path for topic in TOPICS)
    assert all(first_path in written_before[path] for path in other_paths)
    assert all(
        workspace.lake(topic).path
        in written_before[workspace.rejected_lines(topic).path]
        for topic in TOPICS
    )


def test_streaming_mart_matches_batch_mart_across_restarts(spark, workspace, tmp_path):
    def run_mart_stream() -> Table:
        return jobs.maintain_mart(
            workspace,
            Events.per_topic(lambda topic: stream_input(spark, tmp_path, topic.name)),
        )

    append_input_file(
        spark,
        tmp_path,
        "loan_applications",
        [application(customer_id="old"), application(customer_id=None)],
    )
    append_input_file(
        spark,
        tmp_path,
        "repayments",
        [repayment(days_past_due=45), repayment(customer_id=None)],
    )
    append_input_file(
        spark, tmp_path, "behavioral_signals", [signal(), signal(customer_id=None)]
    )
    with stopped("upsert", "mart", after_write=True):
        run_mart_stream()
    append_input_file(spark, tmp_path, "loan_applications", [application()])
    append_input_file(
        spark, tmp_path, "behavioral_signals", [signal(cash_flow_ratio=0.4)]
    )

    mart = run_mart_stream()
    assert_same_rows(
        collect_records(mart.read()),
        collect_records(mart_portfolio(read_events(spark, tmp_path))),
    )
    assert dict(
        mart.read_versioned().select("customer_id", "table_version").collect()
    ) == {"old": 0, None: 0, "c1": 1}
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_handles_duplicate_and_late_arriving_repayments_after_restart(
    spark, workspace, tmp_path
):
    june = repayment(ts=datetime(2026, 6, 1), days_past_due=70)
    january = repayment(
        ts=datetime(2025, 1, 1), days_past_due=31, loan_id=None, amount_paid=None
    )
    for batch in ([june] * 3, [june, january]):
        append_input_file(spark, tmp_path, "repayments", batch)
        deduplicated_df, collections_df, first_delinquency_df = (
            job(workspace, stream_input(spark, tmp_path, "repayments")).read()
            for job in (
                jobs.deduplicate_repayments,
                jobs.maintain_collections,
                jobs.track_first_delinquency,
            )
        )
    assert_same_rows(collect_records(deduplicated_df), [june, january])
    assert sorted(collections_df.collect()) == [
        ("2025-01", "dpd_31_60", 1, 0, 1000, 0, 0),
        ("2026-06", "dpd_60_plus", 1, 0, 1000, 1000, 0),
    ]
    assert first_delinquency_df.collect() == [
        ("c1", january["event_id"], None, january["ts"], 31, 70, june["ts"])
    ]


def test_alerts_and_online_features_recover_after_restart(spark, workspace, tmp_path):
    signals_df = stream_input(spark, tmp_path, "behavioral_signals")
    append_input_file(
        spark,
        tmp_path,
        "behavioral_signals",
        [signal(cash_flow_ratio=0.5), signal(cash_flow_ratio=1.0)],
    )
    with stopped("append", "alerts", after_write=True):
        jobs.emit_alerts(workspace, signals_df)
    with stopped("upsert", "online_store", after_write=False):
        jobs.maintain_online_store(workspace, signals_df)
    append_input_file(
        spark,
        tmp_path,
        "behavioral_signals",
        [signal(cash_flow_ratio=3.0, balance_volatility=20_000.0)],
    )

    alerts_df = (
        jobs.emit_alerts(workspace, signals_df)
        .read()
        .select("cash_flow_ratio", "low_cash_flow", "volatility_spike")
    )
    assert sorted(alerts_df.collect()) == [(0.5, True, False), (3.0, False, True)]
    online_store_df = jobs.maintain_online_store(workspace, signals_df).read()
    assert online_store_df.select(
        "signal_rows", "avg_cash_flow_ratio", "avg_balance_volatility"
    ).collect() == [(3, 1.5, 8000)]


def test_online_store_reads_state_once_per_updated_customer(
    spark, workspace, tmp_path, monkeypatch
):
    state_operators = []
    original_stop = StreamingQuery.stop

    def spy_stop(query):
        state_operators.extend(
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", spy_stop)
    signals = [
        *[signal()] * 2,
        signal(customer_id=None),
        signal(customer_id="", cash_flow_ratio=None),
    ]
    append_input_file(spark, tmp_path, "behavioral_signals", signals)
    online_store_df = jobs.maintain_online_store(
        workspace, stream_input(spark, tmp_path, "behavioral_signals")
    ).read()
    features_df = online_store_df.select(
        "customer_id", "signal_rows", "avg_cash_flow_ratio"
    )
    assert sorted(features_df.collect()) == [("", 1, 1), ("c1", 2, 1.2)]
    assert (
        sum(operator.customMetrics["rocksdbGetCount"] for operator in state_operators)
        == 2
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "listed"),
    [(0, 0), (10**6, 0), (0, 9)],
    ids=["large", "medium", "small"],
)
def test_serves_each_score_request_exactly_once(
    spark, workspace, tmp_path, monkeypatch, rows_read, broadcast_bytes, listed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(jobs, "MAX_LISTED_IDS", listed)
    schema = "customer_id string, model_id string, probability double, predicted int"
    scores_df = create_small_df(spark, [("c1", "m", 0.8, 1)], schema)
    requests_df = stream_input(spark, tmp_path, "feature_requests")
    append_input_file(
        spark,
        tmp_path,
        "feature_requests",
        [{"request_id": 1, "customer_id": "c1"}, {"request_id": 2}],
    )
    with stopped("append", "request_scores", after_write=True):
        jobs.serve_score_requests(workspace, requests_df, scores_df)
    append_input_file(
        spark, tmp_path, "feature_requests", [{"request_id": 3, "customer_id": "C1"}]
    )
    responses_df = jobs.serve_score_requests(workspace, requests_df, scores_df).read()
    actual = responses_df.select("request_id", "is_found", "predicted").collect()
    assert sorted(actual) == [(1, True, 1), (2, False, None), (3, False, None)]
    assert rows_read[-1] == 3


def test_replay_input_produces_multiple_micro_batches(spark, workspace, tiny_data):
    assert (
        jobs.emit_alerts(
            workspace, replay_input(spark, tiny_data, "behavioral_signals", batches=4)
        ).version
        == 3
    )
