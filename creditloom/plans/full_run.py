"""End-to-end pipeline that runs all three layers, from new topic lines to a registered model.

Each completed stage writes a checkpoint under the run ID. Restarting the same run skips completed stages
and reruns an interrupted one, which is safe because every stage is idempotent.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.features.store import MASTER, FeatureStore
from creditloom.lake.conformance import append_or_quarantine_events
from creditloom.plans.layers import register_run
from creditloom.preparation.prepared import prepare
from creditloom.quality.gate import validate
from creditloom.registry.store import Registry
from creditloom.session import create_small_df
from creditloom.sources.files import JsonDocumentStore
from creditloom.sources.inputs import Events
from creditloom.sources.table import BatchId
from creditloom.sources.workspace import Workspace
from creditloom.streaming.ingestion import LineSource, ingest
from creditloom.training.experiment import TrainingRun
from creditloom.warehouse.build import rebuild_warehouse

log = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when a data quality check fails, blocking all downstream stages."""

    def __init__(self, checks_passed: int):
        super().__init__(f"only {checks_passed} checks passed")
        self.checks_passed = checks_passed


def backfill_lake(workspace: Workspace, events: Events) -> None:
    """Backfill the lake from existing event tables, quarantining invalid rows. The backfill is applied only once."""
    append_or_quarantine_events(workspace, events, BatchId("history"))


def run_all(workspace: Workspace, source: LineSource, run: TrainingRun) -> DataFrame:
    """Run the pipeline and return each stage's status ('done', 'failed' or 'skipped') and `produced` count."""
    checkpoints = JsonDocumentStore(
        workspace.spark, workspace.path(f"runs/{run.run_id}/stages")
    )
    report_rows, has_failed = [], False
    for stage_no, (name, run_stage) in enumerate(
        _build_stages(workspace, source, run).items(), start=1
    ):
        try:
            if not has_failed and not checkpoints.exists(name):
                log.info("stage %d of run %s: %s", stage_no, run.run_id, name)
                checkpoints.create(name, {"produced": run_stage()})
            outcome = (
                ("skipped", None)
                if has_failed
                else ("done", checkpoints.read(name)["produced"])
            )
        except QualityGateError as exc:
            outcome, has_failed = ("failed", exc.checks_passed), True
        report_rows.append((stage_no, name, *outcome))
    return create_small_df(
        workspace.spark,
        report_rows,
        "stage_no int, stage string, status string, produced bigint",
    )


def _build_stages(
    workspace: Workspace, source: LineSource, run: TrainingRun
) -> dict[str, Callable[[], int]]:
    store = FeatureStore(workspace)

    def build_warehouse() -> int:
        rebuild_warehouse(workspace, workspace.lake_events())
        return workspace.mart().read().count()

    def validate_and_publish() -> int:
        validation = validate(store)
        if not validation.gate_open:
            raise QualityGateError(len(validation.passed))
        store.publish()
        return len(validation.passed)

    def register_model() -> int:
        register_run(run)
        return Registry(workspace).cards().count()

    return {
        "ingest": lambda: sum(
            table.row_count for table in ingest(workspace, source).values()
        ),
        "warehouse": build_warehouse,
        "features": lambda: store.rebuild(workspace.mart().read()).read(MASTER).count(),
        "validation": validate_and_publish,
        "preparation": lambda: prepare(workspace).rows.count(),
        "training": lambda: run.train().results().count(),
        "registration": register_model,
    }
