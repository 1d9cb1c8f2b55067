"""Training job that fits both models, compares them on the test set and logs the run.

Artifacts are stored under `runs/<run_id>/`. The `runs/index` table lists all runs with their
hyperparameters and metrics.
"""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from creditloom.evaluation import metrics
from creditloom.functions import columns, literal, lookup
from creditloom.operators.frames import union_all
from creditloom.preparation.matrix import LABEL
from creditloom.preparation.prepared import Prepared, load_prepared
from creditloom.preparation.splits import explanation_sample
from creditloom.scoring import importance, shapley
from creditloom.scoring.forest import Forest, load_forest, build_node_table
from creditloom.scoring.linear import LinearModel
from creditloom.session import run_in_parallel, materialize, create_small_df
from creditloom.sources.table import BatchId, Table
from creditloom.sources.workspace import Workspace
from creditloom.training import boosting, logistic

BASELINE_MODEL = "logistic_baseline"
TREE_MODEL = "boosted_trees"
COMPARISON_COLUMNS = (
    "model",
    "train_rows",
    "test_rows",
    "test_positives",
    "tp",
    "fp",
    "fn",
    "tn",
    *metrics.METRICS,
    "verdict",
)


def get_run_index(workspace: Workspace) -> Table:
    return workspace.table("runs/index")


class TrainingRun:
    """The models and reports of a training run. Pass an existing `run_id` to read that run's artifacts."""

    def __init__(
        self,
        workspace: Workspace,
        run_id: str | None = None,
        baseline_settings: logistic.LogisticSettings = logistic.DEFAULT_SETTINGS,
        tree_settings: boosting.BoostingSettings = boosting.DEFAULT_SETTINGS,
    ):
        self.workspace = workspace
        self.run_id = run_id or uuid.uuid4().hex
        self.settings = {BASELINE_MODEL: baseline_settings, TREE_MODEL: tree_settings}

    def artifact(self, name: str) -> Table:
        """Return the artifact table for a model name, 'feature_importance', 'classification_report' or 'explanations'."""
        return self.workspace.table(f"runs/{self.run_id}/{name}")

    def baseline(self) -> LinearModel:
        """Load the saved baseline model with its scaling parameters."""
        return LinearModel.load(self.artifact(BASELINE_MODEL).read(), BASELINE_MODEL)

    def trees(self) -> Forest:
        """Load the saved boosted tree model."""
        return load_forest(self.artifact(TREE_MODEL).read(), TREE_MODEL)

    def results(self) -> DataFrame:
        """Return this run's two rows from the run index, one per model."""
        return (
            get_run_index(self.workspace)
            .read()
            .filter(f"run_id = {literal(self.run_id)}")
        )

    def train(self) -> "TrainingRun":
        """Train on the stored feature matrices and save all artifacts. Skips a run that is already in the index."""
        spark = self.workspace.spark
        batch_id = BatchId(self.run_id)
        if get_run_index(self.workspace).holds(batch_id):
            return self
        prepared = load_prepared(self.workspace)
        models = self.fit_both(prepared)
        predictions = materialize(
            union_all(
                model.score(prepared.test).select(
                    *columns(model_id=literal(name), outcome=LABEL), "probability"
                )
                for name, model in models.items()
            )
        )
        tasks = [
            lambda: materialize(self._comparison(predictions, prepared)),
            lambda: self.artifact("feature_importance").replace(
                self.top_features(prepared)
            ),
            lambda: self.artifact("classification_report").replace(
                metrics.classification_report(predictions)
            ),
            lambda: self.artifact("explanations").replace(
                explain_sample(prepared, models[TREE_MODEL])
            ),
        ]
        get_run_index(self.workspace).append(run_in_parallel(spark, tasks)[0], batch_id)
        return self

    def fit_baseline(self, prepared: Prepared) -> LinearModel:
        """Fit the logistic baseline on the scaled training set and save the model."""
        model = logistic.fit_logistic(
            prepared.train, prepared.scales, self.settings[BASELINE_MODEL]
        )
        self.artifact(BASELINE_MODEL).replace(
            model.table(self.workspace.spark, BASELINE_MODEL)
        )
        return model

    def fit_trees(self, prepared: Prepared) -> Forest:
        """Fit boosted trees on the unscaled training set, with early stopping on the test set, and save the model."""
        settings = self.settings[TREE_MODEL]
        fit_result = boosting.fit_boosted_trees(
            prepared.train, prepared.test, prepared.feature_names, settings
        )
        self.artifact(TREE_MODEL).replace(
            build_node_table(self.workspace.spark, TREE_MODEL, fit_result.nodes)
        )
        return Forest(fit_result.nodes, prepared.feature_names)

    def fit_both(self, prepared: Prepared) -> dict[str, LinearModel | Forest]:
        tasks = [lambda: self.fit_baseline(prepared), lambda: self.fit_trees(prepared)]
        return dict(
            zip(
                (BASELINE_MODEL, TREE_MODEL),
                run_in_parallel(self.workspace.spark, tasks),
                strict=True,
            )
        )

    def top_features(self, prepared: Prepared) -> DataFrame:
        """Return each model's most important features. Features not used in any split get a tree importance of 0."""
        feature_rows = ((TREE_MODEL, name) for name in prepared.feature_names)
        all_features = create_small_df(
            self.workspace.spark, feature_rows, "model_id string, feature string"
        )
        split_importance = importance.compute_tree_importance(
            self.artifact(TREE_MODEL).read()
        )
        tree_importance = all_features.join(
            split_importance, all_features.columns, "left"
        ).fillna(0.0)
        combined_importance = tree_importance.unionByName(
            importance.compute_linear_importance(self.artifact(BASELINE_MODEL).read())
        )
        return importance.top_features(combined_importance).withColumnRenamed(
            "model_id", "model"
        )

    def _comparison(self, predictions: DataFrame, prepared: Prepared) -> DataFrame:
        run_cols = columns(
            model="model_id",
            train_rows=f"{prepared.train.count()}L",
            test_rows="rows_used",
            test_positives="positives",
            verdict=metrics.GINI_RATING_EXPR,
            run_id=literal(self.run_id),
            finished=literal(datetime.now(UTC).isoformat()),
            data_version=str(self.workspace.table("prepared/train").version),
            features=literal(prepared.feature_names),
            params=lookup(
                "model_id",
                {
                    name: json.dumps(settings._asdict())
                    for name, settings in self.settings.items()
                },
            ),
        )
        run_metrics = metrics.evaluate(
            predictions, largest_group=prepared.test.count()
        ).select("*", *run_cols)
        return run_metrics.select(
            "run_id",
            "finished",
            "data_version",
            *COMPARISON_COLUMNS,
            "features",
            "params",
        )


def explain_sample(prepared: Prepared, forest: Forest) -> DataFrame:
    """Return Shapley values and scores for a deterministic sample of test set customers."""
    sample = explanation_sample(
        prepared.test.selectExpr("row_key AS customer_id", "features")
    )
    return shapley.explain(
        forest.score(sample),
        forest,
        keep=("sample_no", "customer_id", "margin", "probability"),
    )
