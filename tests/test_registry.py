import json

import numpy as np
import pytest

from creditloom.registry.cards import flatten_cards, read_card_index
from creditloom.scoring.forest import Node, build_node_table
from creditloom.sources.inputs import read_input
from creditloom.sources.table import BatchId
from tests.support import make_input_df


@pytest.fixture
def stump(spark):
    return build_node_table(spark, "unregistered", [Node.leaf(1, 0, 0, 0.75, 10.0)])


def test_reads_model_cards_from_json_index(spark, tmp_path):
    card = {
        "model_id": "scorer_v1",
        "model_name": "scorer",
        "version": 1,
        "status": "champion",
        "registered": "2025-02-03T09:00:00+00:00",
        "metrics": {"auc": 0.9},
        "features": ["max_dpd", "income_k", "avg_dpd", "max_dpd"],
        "params": {"max_depth": 5},
    }
    (tmp_path / "index.json").write_text(json.dumps([card], indent=2))
    (row,) = flatten_cards(
        read_card_index(spark, str(tmp_path / "index.json"))
    ).collect()
    assert (row.model_version, row.auc, row.leaking_features, row.is_serving) == (
        1,
        0.9,
        ["avg_dpd", "max_dpd"],
        True,
    )
