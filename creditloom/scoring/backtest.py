"""Point-in-time backtest of start-of-quarter scores against delinquencies during that quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.history import deduplicate_signals_with_known_at
from creditloom.functions import columns, literal, quarter_label
from creditloom.operators.auc import exact_auc
from creditloom.preparation.matrix import LABEL, assemble_vectors, build_model_matrix
from creditloom.scoring.forest import Forest
from creditloom.session import collect_bounded, materialize
from creditloom.sources.inputs import Events
from creditloom.warehouse.tables import DELINQUENCY_CONDITION, mart_portfolio

MAX_QUARTERS = 400
QUARTER_EXPR = quarter_label("ts")


def backtest_by_quarter(
    events: Events, signal_arrivals: DataFrame, model_id: str, forest: Forest
) -> DataFrame:
    """Evaluate the model for each quarter with repayments, on customers who were not delinquent at its start.

    Events are deduplicated and take effect the quarter after they became known. Customers are scored once per
    quarter with new events and the score is carried forward, which avoids shuffling every event once per quarter.
    """
    repayment_quarters = events.repayments.selectExpr(QUARTER_EXPR).distinct()
    quarters = sorted(
        quarter
        for (quarter,) in collect_bounded(repayment_quarters, MAX_QUARTERS, "quarters")
    )
    last_quarter = literal(max(quarters, default=None))

    def filter_before_last_quarter(df: DataFrame, known_at_col: str) -> DataFrame:
        customer_events = df.filter("customer_id IS NOT NULL").selectExpr(
            "*", f"{quarter_label(known_at_col)} AS known_in"
        )
        return customer_events.filter(f"known_in < {last_quarter}")

    # Shrink the deduplication shuffles: the mart only counts loan IDs, and no signal is known before its `ts`.
    repayments = events.repayments.withColumn(
        "loan_id", F.expr("IF(loan_id IS NULL, NULL, '')")
    )
    signals = events.signals.filter(
        f"customer_id IS NOT NULL AND (ts IS NULL OR {QUARTER_EXPR} < {last_quarter})"
    )
    known_events = Events(
        filter_before_last_quarter(events.applications, "ts").dropDuplicates(
            ["event_id"]
        ),
        filter_before_last_quarter(repayments, "ts").dropDuplicates(["event_id"]),
        filter_before_last_quarter(
            deduplicate_signals_with_known_at(signals, signal_arrivals), "known_at"
        ),
    )
    history = mart_portfolio(known_events, period="known_in")
    non_delinquent_df = assemble_vectors(
        build_model_matrix(history, keep=("known_in", "next_period"))
    ).filter(f"{LABEL} = 0")
    delinquencies = events.repayments.filter(DELINQUENCY_CONDITION)
    delinquent_quarters = delinquencies.groupBy("customer_id").agg(
        *columns(late_in=f"collect_set({QUARTER_EXPR})")
    )
    eval_cols = columns(
        score="round(margin, 6)", label="IF(array_contains(late_in, quarter), 1, 0)"
    )
    scored_df = materialize(
        forest.score(non_delinquent_df.join(delinquent_quarters, "customer_id", "left"))
        .selectExpr(
            "*", f"explode(CAST({literal(quarters)} AS array<string>)) AS quarter"
        )
        .filter(
            "quarter > known_in AND (next_period IS NULL OR quarter <= next_period)"
        )
        .select("predicted", "quarter", *eval_cols)
    )

    count_exprs = {
        "customers": "count(*)",
        "turned_late": "sum(label)",
        "warned": "sum(predicted)",
        "caught": "sum(label * predicted)",
    }
    rate_cols = columns(
        precision="coalesce(try_divide(caught, warned), 0)",
        recall="coalesce(try_divide(caught, turned_late), 0)",
    )
    report = (
        scored_df.groupBy("quarter")
        .agg(*columns(count_exprs))
        .join(exact_auc(scored_df, ["quarter"]), "quarter")
    )
    return report.select(
        "quarter", *columns(model_id=literal(model_id)), *count_exprs, *rate_cols, "auc"
    )
