"""The early warning watchlist: at-risk, non-delinquent customers prioritised for outreach, with reason codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal, one_of
from creditloom.operators.ordering import with_row_index
from creditloom.preparation.matrix import LABEL, assemble_vectors, build_model_matrix
from creditloom.reports.early_warning import CUSTOMER_FLAGS
from creditloom.scoring.forest import Forest
from creditloom.scoring.importance import rank_warning_signals
from creditloom.scoring.shapley import explain
from creditloom.session import materialize
from creditloom.sources.workspace import Workspace
from creditloom.warehouse.tables import LOSS_GIVEN_DEFAULT


def publish_watchlist(workspace: Workspace, model_id: str, forest: Forest) -> DataFrame:
    """Replace `reports/watchlist` with the watchlist built from a single mart snapshot, and read it back."""
    return (
        workspace.table("reports/watchlist")
        .replace(watchlist(workspace.mart().read(), model_id, forest))
        .read()
    )


def watchlist(mart: DataFrame, model_id: str, forest: Forest) -> DataFrame:
    """Rank non-delinquent customers with a positive prediction or a warning flag by expected loss, nulls last.

    `reasons` lists which of the portfolio's top five behavioural signals raise the customer's score,
    largest contribution first. `mart` is read twice, so pass a materialised DataFrame.
    """
    flagged = mart.select("*", *columns(CUSTOMER_FLAGS))
    customers = assemble_vectors(
        build_model_matrix(flagged, ["loan_amount", *CUSTOMER_FLAGS])
    )
    signals = [
        row.feature
        for row in rank_warning_signals(explain(customers, forest)).collect()
    ]

    output_cols = ("probability", *CUSTOMER_FLAGS, "expected_loss")
    at_risk = (
        forest.score(customers.filter(f"{LABEL} = 0"))
        .filter(" OR ".join(["predicted = 1", *CUSTOMER_FLAGS]))
        .selectExpr(
            "*",
            f"probability * {literal(LOSS_GIVEN_DEFAULT)} * loan_amount AS expected_loss",
        )
    )
    contribution = "round(contribution, 6)"
    risk_drivers = f"collect_list(struct(-{contribution}, feature)) FILTER (WHERE {one_of('feature', signals)} AND {contribution} > 0)"
    explained = explain(at_risk, forest, keep=("customer_id", *output_cols)).groupBy(
        "customer_id", *output_cols
    )
    with_reasons = materialize(
        explained.agg(*columns(reasons=f"sort_array({risk_drivers}).feature"))
    )
    ranked = with_row_index(
        with_reasons, [F.round("expected_loss", 6).desc(), "customer_id"], "place"
    )
    return ranked.select(
        "customer_id",
        *columns(watch_rank="place + 1", model_id=literal(model_id)),
        *output_cols,
        "reasons",
    )
