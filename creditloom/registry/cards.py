"""Queries and transformations on the model card table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.evaluation.metrics import GINI_RATING_EXPR, model_metrics
from creditloom.functions import columns, iso_date, literal
from creditloom.preparation.matrix import LEAKAGE_FEATURES
from creditloom.session import collect_bounded
from creditloom.sources.schemas import SCHEMAS

# Registered names of the tree models and the linear models, respectively.
SCORER_MODEL_NAME = "delinquency_scorer"
BASELINE_MODEL_NAME = "delinquency_baseline"
# Minimum AUC (inclusive) for promotion to champion.
MIN_PROMOTION_AUC = 0.75
MAX_CHALLENGERS = 1000


def read_card_index(spark: SparkSession, path: str) -> DataFrame:
    """Read model cards from a JSON array file, accepting `version` as an alias for `model_version`."""
    cards = spark.read.json(
        path, f"{SCHEMAS['model_cards']}, version int", multiLine=True, mode="FAILFAST"
    )
    return cards.withColumn(
        "model_version", *columns(model_version="coalesce(model_version, version)")
    ).drop("version")


def get_champion_id(cards: DataFrame, model_name: str) -> str:
    """Return the champion's ID for `model_name`, choosing the highest version if there are several."""
    champions = cards.filter(
        f"model_name = {literal(model_name)} AND status = 'champion'"
    )
    latest_champion = (
        champions.orderBy(cards.model_version.desc(), "model_id")
        .select("model_id")
        .first()
    )
    if latest_champion is None:
        raise LookupError(f"{model_name} has no champion")
    return latest_champion.model_id


def get_challenger_ids(cards: DataFrame, model_name: str) -> list[str]:
    challengers = cards.filter(
        f"model_name = {literal(model_name)} AND status = 'challenger'"
    ).select("model_id")
    return sorted(
        card.model_id
        for card in collect_bounded(challengers, MAX_CHALLENGERS, "challengers")
    )


def flatten_cards(cards: DataFrame) -> DataFrame:
    """Flatten the model cards, adding serving status and any leakage features used in training."""
    leakage_expr = f"sort_array(array_intersect(features, {literal(LEAKAGE_FEATURES)}))"
    return cards.selectExpr(
        "model_id",
        "model_name",
        "model_version",
        "status",
        f"{iso_date('left(registered, 10)')} AS registered_on",
        "metrics.*",
        "n_features",
        f"{leakage_expr} AS leaking_features",
        _top_ranked_per_name_expr("status = 'champion'", "model_version DESC")
        + " AS is_serving",
    )


def build_leaderboard(cards: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join cards to their logged prediction metrics and flag the best model per name that passes the AUC gate."""
    metric_cols = columns(
        card_auc="metrics.auc",
        rows_used="coalesce(rows_used, 0)",
        auc="auc",
        gini="gini",
        verdict=f"IF(gini IS NULL, NULL, {GINI_RATING_EXPR})",
        passes_gate=f"(auc >= {literal(MIN_PROMOTION_AUC)}) IS TRUE",
    )
    return (
        cards.join(model_metrics(predictions), "model_id", "left")
        .select("model_id", "model_name", "model_version", "status", *metric_cols)
        .select(
            "*",
            *columns(
                is_best=_top_ranked_per_name_expr(
                    "passes_gate", "auc DESC, model_version DESC"
                )
            ),
        )
    )


def promote_models(cards: DataFrame, promote_condition: str) -> DataFrame:
    """Promote cards matching `promote_condition` to champion and archive other champions with the same model name."""
    archive_condition = f"status = 'champion' AND bool_or({promote_condition}) OVER (PARTITION BY model_name)"
    status_expr = f"CASE WHEN {promote_condition} THEN 'champion' WHEN {archive_condition} THEN 'archived' ELSE status END"
    return cards.withColumn("status", *columns(status=status_expr))


def _top_ranked_per_name_expr(condition: str, order_by: str) -> str:
    rank_expr = f"row_number() OVER (PARTITION BY model_name ORDER BY {condition} DESC, {order_by}, model_id)"
    return f"({condition} AND {rank_expr} = 1)"
