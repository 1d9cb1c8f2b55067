from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from creditloom.features.history import (
    compute_point_in_time_features,
    deduplicate_signals_with_known_at,
)
from creditloom.warehouse.tables import mart_portfolio
from tests.support import connect_duckdb, make_input_df, signal


def test_point_in_time_features_use_signals_received_before_request_date(spark):
    balances = {"unlogged": 100.0, "late": 300.0}
    signals = [
        signal(event_id=event_id, avg_monthly_balance=balance)
        for event_id, balance in balances.items()
    ]
    arrivals = [
        {"event_id": "late", "arrived_at": ts}
        for ts in (None, datetime(2025, 3, 5), datetime(2025, 4, 1))
    ]
    arrivals_df = make_input_df(spark, "signal_arrivals", arrivals)
    signals_df = deduplicate_signals_with_known_at(
        make_input_df(spark, "behavioral_signals", signals * 2), arrivals_df
    )
    requests = [
        {"requested_at": datetime(2025, 3, day, 23), "customer_id": "c1"}
        for day in (1, 5, 6)
    ]
    features_df = compute_point_in_time_features(
        make_input_df(spark, "feature_requests", requests), signals_df
    )
    assert features_df.orderBy("requested_at").select(
        "signal_rows", "avg_balance"
    ).collect() == [(0, 0), (1, 100), (2, 200)]
