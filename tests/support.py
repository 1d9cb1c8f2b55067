"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.definitions import build_definition_sql
from creditloom.lake.lines import JSON_KEYS
from creditloom.session import create_small_df
from creditloom.sources.inputs import Events
from creditloom.sources.schemas import SCHEMAS

_event_counter = count()


def _make_event(event_type: str, fields: dict) -> dict:
    envelope = {
        "event_id": f"e{next(_event_counter):06}",
        "event_type": event_type,
        "ts": datetime(2025, 3, 1, 12),
    }
    return envelope | {"customer_id": "c1"} | fields


# The customers, loans and accounts below are synthetic test data.
def application(**changes) -> dict:
    defaults = {
        "age": 30,
        "income_monthly": 50_000.0,
        "employment_type": "salaried",
        "city_tier": "tier1",
        "credit_score_proxy": 700.0,
        "loan_amount": 100_000.0,
        "loan_tenure_months": 12,
        "loan_product": "personal",
        "interest_rate": 12.0,
        "origination_channel": "app",
        "approval_status": "approved",
        "risk_grade": "B",
        "origination_date": "2025-03-01",
        "cost_of_acquisition_inr": 500.0,
        "approval_turnaround_days": 1.5,
    }
    return _make_event("loan_application", defaults | changes)


def repayment(**changes) -> dict:
    defaults = {
        "loan_id": "l1",
        "emi_due_date": datetime(2025, 3, 1),
        "emi_amount": 1000.0,
        "amount_paid": 1000.0,
        "days_past_due": 0,
        "payment_mode": "upi",
        "is_partial": False,
    }
    return _make_event("repayment", defaults | changes)


def signal(**changes) -> dict:
    defaults = {
        "avg_monthly_balance": 20_000.0,
        "balance_volatility": 2000.0,
        "num_spending_shocks": 0,
        "cash_flow_ratio": 1.2,
        "app_login_frequency": 10,
        "missed_bill_payments": 0,
    }
    return _make_event("behavioral_signal", defaults | changes)


def json_line(event: dict) -> str:
    return json.dumps(
        {JSON_KEYS.get(name, name): value for name, value in event.items()},
        default=datetime.isoformat,
    )


def topic_lines(
    topic: str,
    texts: Iterable[str],
    first_id: int = 1,
    delivered: date = date(2025, 3, 1),
) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "topic": topic,
            "delivery_date": delivered,
            "line_text": text,
        }
        for line_id, text in enumerate(texts, first_id)
    ]


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, setting omitted columns to null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return create_small_df(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def make_events(
    spark: SparkSession, applications=(), repayments=(), signals=()
) -> Events:
    topic_rows = iter((applications, repayments, signals))
    return Events.per_topic(
        lambda topic: make_input_df(spark, topic.name, next(topic_rows))
    )


def append_input_file(
    spark: SparkSession, data_dir: Path, table_name: str, rows: Iterable[dict]
) -> None:
    """Append the rows to an input table as a single Parquet file."""
    make_input_df(spark, table_name, rows).coalesce(1).write.parquet(
        str(data_dir / f"{table_name}.parquet"), mode="append"
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str = "customer_id") -> dict:
    records = collect_records(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the `with` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def pairwise_auc(scores, labels) -> float | None:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (signs.mean() + 1) / 2 if signs.size else None


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection loaded with the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE TABLE {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_records(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def fetch_reference_records(
    connection: duckdb.DuckDBPyConnection, query_name: str
) -> list[dict]:
    return fetch_sql_records(connection, build_definition_sql(query_name))


def assert_matches_reference_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query_name: str
) -> None:
    assert_same_rows(
        collect_records(df), fetch_reference_records(connection, query_name)
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert got.keys() == wanted.keys(), got.keys() ^ wanted.keys()
        differences = {
            name: (got[name], wanted[name])
            for name in got
            if not _is_close(got[name], wanted[name])
        }
        assert not differences, f"{differences} in {str(got)[:300]}"


def _sort_key(row: dict) -> tuple[str, str]:
    fields = sorted(row.items())
    exact_fields = [field for field in fields if not isinstance(field[1], float | list)]
    return repr(exact_fields), repr(
        [f"{value + 0.0:.6e}" for _, value in fields if isinstance(value, float)]
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
