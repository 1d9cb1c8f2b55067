"""The data, feature and model layers. Each reads the previous layer's workspace output and is safe to rerun."""

from pyspark.sql import DataFrame

from creditloom.evaluation.metrics import METRICS
from creditloom.features.store import MASTER, FeatureStore
from creditloom.functions import columns, literal, rounded
from creditloom.preparation.matrix import model_matrix
from creditloom.preparation.prepared import prepare
from creditloom.quality.gate import ValidationResult, validate
from creditloom.registry.cards import MIN_PROMOTION_AUC, SCORER_MODEL_NAME
from creditloom.registry.store import Registry
from creditloom.reports.findings import summarize_portfolio, publish_findings
from creditloom.scoring.forest import score_customers
from creditloom.sources.schemas import APPLICATIONS, REPAYMENTS, SIGNALS
from creditloom.sources.table import BatchId
from creditloom.sources.workspace import Workspace
from creditloom.streaming.ingestion import LineSource, ingest
from creditloom.streaming.jobs import store_scores
from creditloom.training.experiment import TREE_MODEL, TrainingRun
from creditloom.warehouse.build import rebuild_warehouse


def run_data_layer(workspace: Workspace, source: LineSource) -> DataFrame:
    """Ingest new lines and rebuild the warehouse. Returns lake row counts and the portfolio summary as one row."""
    lake_stats = ingest(workspace, source)
    rebuild_warehouse(workspace, workspace.lake_events())
    row_counts = {
        "application_rows": lake_stats[APPLICATIONS.name].row_count,
        "repayment_rows": lake_stats[REPAYMENTS.name].row_count,
        "signal_rows": lake_stats[SIGNALS.name].row_count,
        "rejected_lines": sum(table.rejected_lines for table in lake_stats.values()),
    }
    summary_df = summarize_portfolio(workspace.mart().read())
    return summary_df.select(
        *columns({name: f"{count}L" for name, count in row_counts.items()}), "*"
    )


def run_reports(workspace: Workspace, source: LineSource) -> dict[str, DataFrame]:
    """Ingest new lines, rebuild the warehouse and overwrite the three analyst reports."""
    lake_stats = ingest(workspace, source)
    rebuild_warehouse(
        workspace,
        workspace.lake_events(),
        signal_rows=lake_stats[SIGNALS.name].row_count,
    )
    return publish_findings(workspace)


def run_feature_layer(workspace: Workspace) -> tuple[ValidationResult, DataFrame]:
    """Rebuild and validate the feature tables, and publish the offline matrix only if every check passes.

    Returns the validation result and a one-row summary, whose matrix statistics are null if validation fails.
    """
    store = FeatureStore(workspace).rebuild(workspace.mart().read())
    validation = validate(store)
    summary_exprs = {
        "master_rows": "count(*)",
        "checks_passed": str(len(validation.passed)),
        "checks_failed": str(len(validation.failed)),
        "gate_open": literal(validation.gate_open),
        "training_rows": "bigint(NULL)",
        "total_features": "int(NULL)",
        "delinquency_rate_pct": "double(NULL)",
    }
    if validation.gate_open:
        matrix_df = store.publish()
        summary_exprs["training_rows"] = f"{matrix_df.count()}L"
        summary_exprs["total_features"] = str(len(matrix_df.columns) - 1)
        summary_exprs["delinquency_rate_pct"] = rounded("100 * avg(is_delinquent)", 1)
    return validation, store.read(MASTER).agg(*columns(summary_exprs))


def run_model_layer(workspace: Workspace, run_id: str | None = None) -> str | None:
    """Prepare the master table, train on it and register the tree model. Returns the new model ID."""
    prepare(workspace)
    return register_run(TrainingRun(workspace, run_id).train())


def register_run(run: TrainingRun, min_auc: float = MIN_PROMOTION_AUC) -> str | None:
    """Register a completed run's tree model, promoting it to champion if it passes the `min_auc` threshold.

    Each run is registered only once.
    """
    result = run.results().filter(f"model = {literal(TREE_MODEL)}").first()
    return Registry(run.workspace).register(
        SCORER_MODEL_NAME,
        run.artifact(TREE_MODEL).read(),
        metrics={name: result[name] for name in METRICS},
        features=result.features,
        params=result.params,
        notes=f"training run {run.run_id}",
        gate=min_auc,
        batch=BatchId(run.run_id),
    )


def score_portfolio(workspace: Workspace) -> DataFrame:
    """Score every customer in the stored master table with the champion model, and store the scores."""
    scores_df = score_customers(
        model_matrix(workspace.features(MASTER).read()), *Registry(workspace).champion()
    )
    return store_scores(workspace, scores_df)
