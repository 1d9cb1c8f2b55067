"""Queries that compute and explain customer scores using the models stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.preparation.matrix import (
    assemble_vectors,
    select_complete_rows,
    build_model_matrix,
)
from creditloom.preparation.queries import model_matrix
from creditloom.registry.cards import (
    BASELINE_MODEL_NAME,
    SCORER_MODEL_NAME,
    get_challenger_ids,
    get_champion_id,
)
from creditloom.reports.policy import MONEY_COLUMNS, evaluate_score_cutoffs
from creditloom.scoring import importance, shapley
from creditloom.scoring.backtest import backtest_by_quarter
from creditloom.scoring.comparison import compute_swap_sets
from creditloom.scoring.forest import Forest, load_forest, load_forests, score_customers
from creditloom.scoring.watchlist import publish_watchlist
from creditloom.sources.inputs import read_events, read_input
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.queries import mart_portfolio


def champion_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the registry's champion model."""
    return score_customers(
        model_matrix(spark, data_dir), *_load_champion(spark, data_dir)
    )


def champion_challenger_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decisions each challenger would change if promoted, with delinquent customer counts."""
    _, champion = _load_champion(spark, data_dir)
    challenger_ids = get_challenger_ids(
        read_input(spark, data_dir, "model_cards"), SCORER_MODEL_NAME
    )
    challengers = load_forests(
        read_input(spark, data_dir, "model_nodes"), challenger_ids
    )
    return compute_swap_sets(
        assemble_vectors(model_matrix(spark, data_dir)), champion, challengers
    )


def score_cutoff_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the portfolio that would be retained at each of ten champion score cut-offs."""
    _, champion = _load_champion(spark, data_dir)
    return evaluate_score_cutoffs(
        champion.score(
            assemble_vectors(
                build_model_matrix(mart_portfolio(spark, data_dir), MONEY_COLUMNS)
            )
        )
    )


def tree_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every customer's champion score into exact Shapley values."""
    return _explain_champion(spark, data_dir).drop("feature_value")


def early_warning_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five behavioural signals that contribute most to the champion's scores."""
    return importance.rank_warning_signals(_explain_champion(spark, data_dir))


def early_warning_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank at-risk, non-delinquent customers by expected loss, with the signals behind each warning."""
    workspace = Workspace.scratch(spark)
    workspace.mart().replace(mart_portfolio(spark, data_dir))
    return publish_watchlist(workspace, *_load_champion(spark, data_dir))


def champion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the champion against each quarter's serious delinquencies, using data known at quarter start."""
    arrivals = read_input(spark, data_dir, "signal_arrivals")
    return backtest_by_quarter(
        read_events(spark, data_dir), arrivals, *_load_champion(spark, data_dir)
    )


def stored_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of every stored tree and linear model."""
    trees = importance.compute_tree_importance(
        read_input(spark, data_dir, "model_nodes")
    )
    linear = importance.compute_linear_importance(
        read_input(spark, data_dir, "model_weights")
    )
    combined = trees.selectExpr("*", "'trees' AS model_kind").unionByName(
        linear.selectExpr("*", "'linear' AS model_kind")
    )
    return importance.top_features(combined)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the champion's AUC when each feature in turn is permuted across customers."""
    _, champion = _load_champion(spark, data_dir)
    return importance.compute_permutation_importance(
        assemble_vectors(model_matrix(spark, data_dir)), champion
    )


def _load_champion(spark: SparkSession, data_dir: str) -> tuple[str, Forest]:
    model_id = get_champion_id(
        read_input(spark, data_dir, "model_cards"), SCORER_MODEL_NAME
    )
    return model_id, load_forest(read_input(spark, data_dir, "model_nodes"), model_id)


def _explain_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    _, champion = _load_champion(spark, data_dir)
    return shapley.explain(assemble_vectors(model_matrix(spark, data_dir)), champion)
