import pytest
from creditloom.plans import layers
from creditloom.warehouse.queries import mart_portfolio


def test_failed_quality_gate_blocks_publishing(spark, workspace, dirty_data):
    workspace.mart().replace(mart_portfolio(spark, dirty_data))
    gate_result, summary_df = layers.run_feature_layer(workspace)
    assert (
        summary_df.first()[3:] == (False, None, None, None)
        and gate_result.report.count() == 25
    )
    assert workspace.features("offline_matrix").version == -1
