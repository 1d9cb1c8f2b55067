"""Model feature selection and null imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.features.groups import build_master_table
from creditloom.functions import columns, literal, one_of, rows_of
from creditloom.operators.auc import exact_auc
from creditloom.operators.frames import unpivot_features
from creditloom.operators.quantiles import compute_medians
from creditloom.session import materialize, create_small_df

LABEL = "is_delinquent"

# Model inputs, in feature vector order.
MODEL_FEATURES = (
    "credit_score_proxy",
    "credit_band",
    "avg_shortfall_per_emi",
    "partial_payment_rate",
    "avg_balance",
    "avg_balance_volatility",
    "avg_cash_flow_ratio",
    "volatility_to_balance_ratio",
    "cash_flow_score",
    "stress_score",
    "max_spending_shocks",
    "missed_bills",
    "channel_risk_score",
    "product_risk_score",
    "employment_score",
    "city_tier_encoded",
    "income_k",
    "approved_count",
)
# Features that leak the label, which is derived from days past due and risk grade.
LEAKAGE_FEATURES = (
    "avg_dpd",
    "max_dpd",
    "max_dpd_bucket",
    "delinquency_ratio",
    "delinquent_emis",
    "risk_grade_encoded",
    "total_emis",
)
# A null count or rate means no occurrences, so it becomes 0. Levels such as balances use the median.
ZERO_IMPUTED_FEATURES = (
    "avg_shortfall_per_emi",
    "partial_payment_rate",
    "volatility_to_balance_ratio",
    "max_spending_shocks",
    "missed_bills",
)
MEDIAN_IMPUTED_FEATURES = (
    "avg_balance",
    "avg_balance_volatility",
    "avg_cash_flow_ratio",
    "cash_flow_score",
    "stress_score",
)


def impute_nulls(
    df: DataFrame, with_zero: Sequence[str], with_median: Sequence[str]
) -> DataFrame:
    """Replace nulls with 0 or the column's exact median. Medians are computed only for columns with nulls."""
    nullable_cols = [name for name in with_median if df.schema[name].nullable]
    null_counts = (
        df.selectExpr(*(f"count_if({name} IS NULL)" for name in nullable_cols)).first()
        if nullable_cols
        else ()
    )
    cols_with_nulls = [
        name for name, count in zip(nullable_cols, null_counts, strict=True) if count
    ]
    fill_values = dict.fromkeys(with_zero, 0) | (
        compute_medians(df, cols_with_nulls) if cols_with_nulls else {}
    )
    return df.selectExpr(
        *(
            (
                f"coalesce({name}, {literal(fill_values[name])}) AS {name}"
                if name in fill_values
                else name
            )
            for name in df.columns
        )
    )


def model_matrix(
    master_df: DataFrame,
    keep: Sequence[str] = (),
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Return the imputed model features and the label for each customer with a non-null ID.

    `is_complete` marks rows with no null features after imputation.
    """
    if missing_cols := [name for name in features if name not in master_df.columns]:
        raise ValueError(f"the master table lacks the model features {missing_cols}")
    cast_exprs = (f"double({name}) AS {name}" for name in features)
    df = master_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", *cast_exprs, LABEL, *keep
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in features)
    median_cols = [name for name in MEDIAN_IMPUTED_FEATURES if name in features]
    return impute_nulls(df, ZERO_IMPUTED_FEATURES, median_cols).selectExpr(
        "*", f"{is_complete} AS is_complete"
    )


def build_model_matrix(mart_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the model matrix from a mart, passing the `keep` columns through to avoid joining them back."""
    return model_matrix(build_master_table(mart_df, keep), keep)


def assemble_vectors(
    matrix_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Assemble the feature columns into a single `features` array column."""
    return matrix_df.selectExpr("*", f"array({', '.join(features)}) AS features").drop(
        *features, "is_complete"
    )


def unpack_vector_exprs(vector_col: str) -> list[str]:
    """Return SQL expressions that unpack a model feature vector into named columns."""
    return [
        f"{vector_col}[{index}] AS {name}" for index, name in enumerate(MODEL_FEATURES)
    ]


def select_complete_rows(
    matrix_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select rows with no null features and vectorize them for training with `assemble_vectors`."""
    return assemble_vectors(matrix_df.filter("is_complete"), features)


def count_feature_nulls(master_df: DataFrame) -> DataFrame:
    """Count nulls per model feature before and after imputation, in one pass and without computing medians."""
    df = master_df.filter("customer_id IS NOT NULL")
    null_counts_df = df.agg(
        *columns(
            {name: f"count_if({name} IS NULL)" for name in MODEL_FEATURES},
            looked_at="count(*)",
        )
    )
    nulls_after_exprs = dict.fromkeys(ZERO_IMPUTED_FEATURES, "0L") | {
        name: f"IF({name} = looked_at, {name}, 0L)" for name in MEDIAN_IMPUTED_FEATURES
    }
    report_rows = (
        {
            "feature": literal(name),
            "feature_no": str(feature_no),
            "total_rows": "looked_at",
            "nulls_before": name,
            "nulls_after": nulls_after_exprs.get(name, name),
        }
        for feature_no, name in enumerate(MODEL_FEATURES, start=1)
    )
    return null_counts_df.selectExpr(rows_of(report_rows))


def impute_signals(signals_df: DataFrame) -> DataFrame:
    """Deduplicate signals and impute them like the model features. `filled_fields` counts each row's original nulls."""
    level_cols = ("avg_monthly_balance", "balance_volatility", "cash_flow_ratio")
    count_cols = ("num_spending_shocks", "missed_bill_payments")
    events_df = materialize(
        signals_df.select(
            "event_id", "customer_id", *level_cols, *count_cols
        ).distinct()
    )
    null_count_expr = " + ".join(
        f"int({name} IS NULL)" for name in level_cols + count_cols
    )
    return impute_nulls(
        events_df.selectExpr("*", f"{null_count_expr} AS filled_fields"),
        with_zero=count_cols,
        with_median=level_cols,
    )


def screen_target_leakage(master_df: DataFrame) -> DataFrame:
    """Compute the univariate AUC of each master table feature. A `separation` near 1 indicates target leakage."""
    features = [
        name for name in master_df.columns if name not in ("customer_id", LABEL)
    ]
    values_df = unpivot_features(master_df, features, keep=[LABEL]).dropna()
    auc_df = exact_auc(
        values_df.selectExpr(
            "feature", "round(value, 6) AS score", f"{LABEL} AS label"
        ),
        ["feature"],
    )
    report_cols = columns(
        rows_used="coalesce(positives + negatives, 0)",
        auc="auc",
        separation="greatest(auc, 1 - auc)",
        in_model=one_of("feature", MODEL_FEATURES),
    )
    feature_names_df = create_small_df(
        master_df.sparkSession, ([name] for name in features), "feature string"
    )
    return feature_names_df.join(auc_df, "feature", "left").select(
        "feature", *report_cols
    )
