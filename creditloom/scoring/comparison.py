"""Swap set analysis of champion and challenger decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns
from creditloom.preparation.matrix import LABEL
from creditloom.scoring.decisions import predicted
from creditloom.scoring.forest import Forest


def compute_swap_sets(
    df: DataFrame, champion: Forest, challengers: dict[str, Forest]
) -> DataFrame:
    """Compute customer count and delinquency per challenger and decision pair, scoring all models in one pass."""
    map_entries = (
        col
        for model_id, forest in challengers.items()
        for col in (F.lit(model_id), forest.margin())
    )
    challenger_margins = F.create_map(*map_entries).cast("map<string, double>")
    scored_df = df.select(
        LABEL, champion.margin().alias("margin"), challenger_margins.alias("rivals")
    )
    decision_cols = columns(
        champion_predicted=predicted("margin"),
        challenger_predicted=predicted("rival_margin"),
    )
    return (
        scored_df.selectExpr(
            LABEL, "margin", "explode_outer(rivals) AS (challenger_id, rival_margin)"
        )
        .groupBy("challenger_id", *decision_cols)
        .agg(
            *columns(
                customers="count(*)",
                delinquent=f"sum({LABEL})",
                delinquency_rate=f"avg({LABEL})",
            )
        )
        .filter("challenger_id IS NOT NULL")
    )
