"""Evaluation metrics per `model_id`, computed from the predicted `probability` and the observed `outcome`.

Rows with a null probability, or with an outcome other than 0 or 1, are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, literal, rounded, rows_of
from creditloom.operators.auc import approximate_auc, count_by_score, exact_auc
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import with_running_totals

# A customer is classified as bad above this probability, and a model is rated good above this Gini.
CLASSIFICATION_THRESHOLD = 0.5
GOOD_GINI_THRESHOLD = 0.4

IS_VALID_PREDICTION = "probability IS NOT NULL AND outcome IN (0, 1)"
METRICS = ("auc", "gini", "precision", "recall", "f1")
GINI_RATING_EXPR = (
    f"IF(gini > {literal(GOOD_GINI_THRESHOLD)}, 'Good', 'Needs improvement')"
)


def select_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Filter to valid predictions and rename `probability` and `outcome` to `score` and `label`."""
    return predictions.filter(IS_VALID_PREDICTION).withColumnsRenamed(
        {"probability": "score", "outcome": "label"}
    )


def evaluate(
    predictions: DataFrame,
    group_cols: Sequence[str] = ("model_id",),
    largest_group: int | None = None,
) -> DataFrame:
    """Return each group's row and positive counts, confusion matrix, and METRICS rounded to four decimals."""
    count_cols = columns(
        rows_used="positives + negatives", fn="positives - tp", tn="negatives - fp"
    )
    metric_exprs = {"auc": "auc", "gini": "2 * auc - 1"} | _class_metric_exprs(
        "tp", "fp", "fn"
    )
    # These are ratios of exact counts, so floating-point error only affects the last digits.
    metric_cols = columns(
        {name: rounded(expr, 4, tolerance=1e-14) for name, expr in metric_exprs.items()}
    )
    auc_df = exact_auc(
        select_valid_predictions(predictions),
        group_cols,
        CLASSIFICATION_THRESHOLD,
        largest_group,
    ).select("*", *count_cols)
    return auc_df.select(
        *group_cols, "rows_used", "positives", "tp", "fp", "fn", "tn", *metric_cols
    )


def model_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ("model_id",)
) -> DataFrame:
    """Return the result of `evaluate` without the confusion matrix columns."""
    return evaluate(predictions, group_cols).select(
        *group_cols, "rows_used", "positives", *METRICS
    )


def metrics_by_segment(
    predictions: DataFrame, customers: DataFrame, segment_col: str
) -> DataFrame:
    """Compute model metrics by a string column of `customers`, grouping missing values under '(unknown)'."""
    valid_df = predictions.filter(IS_VALID_PREDICTION).select(
        "model_id", "customer_id", "probability", "outcome"
    )
    segmented_df = lookup_join(
        valid_df, customers.select("customer_id", segment_col), "customer_id"
    )
    return model_metrics(
        segmented_df.fillna("(unknown)", [segment_col]), ("model_id", segment_col)
    )


def estimate_auc(predictions: DataFrame) -> DataFrame:
    """Estimate AUC to within 0.002 and derive Gini from it, without ranking the predictions."""
    auc_df = approximate_auc(select_valid_predictions(predictions), ["model_id"])
    return auc_df.selectExpr(
        "model_id",
        "positives + negatives AS rows_used",
        "positives",
        "auc AS approx_auc",
        "2 * auc - 1 AS approx_gini",
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct probability as an inclusive threshold."""
    counts_df = count_by_score(select_valid_predictions(predictions), ["model_id"])
    curve_cols = columns(
        threshold="score",
        tp="running_positives",
        fp="running_negatives",
        recall="try_divide(running_positives, total_positives)",
        false_positive_rate="try_divide(running_negatives, total_negatives)",
        precision="running_positives / (running_positives + running_negatives)",
    )
    return with_running_totals(
        counts_df, "model_id", F.desc("score"), ["positives", "negatives"]
    ).select("model_id", *curve_cols)


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute predicted and observed bad rates and the Brier score in ten equal-width probability bins."""
    bin_cols = columns(band_from_pct="10 * int(least(floor(10 * score), 9))")
    agg_cols = columns(
        rows_used="count(*)",
        predicted_rate="avg(score)",
        observed_rate="avg(label)",
        brier_score="avg((score - label) * (score - label))",
    )
    return (
        select_valid_predictions(predictions)
        .groupBy("model_id", *bin_cols)
        .agg(*agg_cols)
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support for 'Good' and 'Bad', plus accuracy and macro and weighted averages."""
    predicted_bad = f"score > {literal(CLASSIFICATION_THRESHOLD)}"
    confusion_cols = columns(
        tp=f"count_if({predicted_bad} AND label = 1)",
        fp=f"count_if({predicted_bad} AND label = 0)",
        fn=f"count_if(NOT {predicted_bad} AND label = 1)",
        tn=f"count_if(NOT {predicted_bad} AND label = 0)",
        everyone="count(*)",
    )
    good_exprs = _class_metric_exprs("tn", "fn", "fp")
    bad_exprs = _class_metric_exprs("tp", "fp", "fn")
    report_rows = {
        "Good": good_exprs,
        "Bad": bad_exprs,
        "accuracy": {
            "precision": "double(NULL)",
            "recall": "double(NULL)",
            "f1": "(tp + tn) / everyone",
        },
        "macro avg": {
            name: f"({good_exprs[name]} + {bad_exprs[name]}) / 2" for name in good_exprs
        },
        "weighted avg": {
            name: f"({good_exprs[name]} * (tn + fp) + {bad_exprs[name]} * (tp + fn)) / everyone"
            for name in good_exprs
        },
    }
    support_exprs = {"Good": "tn + fp", "Bad": "tp + fn"}
    report_expr = rows_of(
        {
            "report_row": literal(row_name),
            **metric_exprs,
            "support": support_exprs.get(row_name, "everyone"),
        }
        for row_name, metric_exprs in report_rows.items()
    )
    unrounded_df = (
        select_valid_predictions(predictions)
        .groupBy("model_id")
        .agg(*confusion_cols)
        .selectExpr("model_id", report_expr)
    )
    return unrounded_df.select(
        "model_id",
        "report_row",
        *columns({name: rounded(name, 2) for name in good_exprs}),
        "support",
    )


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    """Return SQL expressions for precision, recall and F1, each defaulting to 0 when undefined."""
    return {
        "precision": f"coalesce(try_divide({tp}, {tp} + {fp}), 0)",
        "recall": f"coalesce(try_divide({tp}, {tp} + {fn}), 0)",
        "f1": f"coalesce(try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn}), 0)",
    }
