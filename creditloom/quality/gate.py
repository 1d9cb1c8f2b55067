"""Data quality gate that validates the stored feature tables before training."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.features.groups import BEHAVIORAL, RISK
from creditloom.features.store import MASTER, FeatureStore
from creditloom.quality.checks import check_behavioral, check_master, check_risk
from creditloom.session import run_in_parallel, create_small_df
from creditloom.sources.table import Table
from creditloom.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHECK_SUITES = {
    RISK.name: check_risk,
    BEHAVIORAL.name: check_behavioral,
    MASTER: check_master,
}
REPORT_SCHEMA = "check_name string, suite string, passed boolean, checks_passed int, gate_open boolean"


class ValidationResult(NamedTuple):
    """The names of the checks that passed and failed, and the stored report."""

    passed: list[str]
    failed: list[str]
    report: DataFrame

    @property
    def gate_open(self) -> bool:
        return not self.failed


def validate(store: FeatureStore) -> ValidationResult:
    """Run all checks without failing fast, and write the report regardless of the outcome."""
    spark = store.workspace.spark

    def run_suite(suite: str) -> list[tuple[str, str, bool]]:
        return [
            (check.check_name, suite, check.passed)
            for check in CHECK_SUITES[suite](store.read(suite)).collect()
        ]

    results = [
        result
        for suite_results in run_in_parallel(
            spark, (partial(run_suite, name) for name in CHECK_SUITES)
        )
        for result in suite_results
    ]
    passed = [name for name, _, is_passed in results if is_passed]
    failed = [name for name, _, is_passed in results if not is_passed]
    report = create_small_df(
        spark, [(*result, len(passed), not failed) for result in results], REPORT_SCHEMA
    )
    report_table = _get_report_table(store.workspace).replace(report.coalesce(1))
    if failed:
        log.warning(
            "%d of %d checks failed: %s", len(failed), len(results), ", ".join(failed)
        )
    return ValidationResult(passed, failed, report_table.read())


def last_validation_failed(workspace: Workspace) -> bool:
    """Return whether the latest validation had a failed check, or False if none has run."""
    return not _get_report_table(workspace).read().filter("NOT passed").isEmpty()


def _get_report_table(workspace: Workspace) -> Table:
    return workspace.table("quality/validation_report", empty_schema=REPORT_SCHEMA)
