"""Month-over-month loan roll rates between days-past-due (DPD) buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns
from creditloom.warehouse.tables import DELINQUENCY_EXPRS

DPD_BUCKET_EXPR = DELINQUENCY_EXPRS["dpd_bucket"]


def compute_roll_rates(repayments: DataFrame) -> DataFrame:
    """Compute the share of loan-months in each DPD bucket that roll to each bucket the next month.

    Instalments are grouped by loan and due month, then bucketed by maximum DPD, or as 'unknown' if no DPD
    is recorded. A loan with no payment for the next month rolls to 'no_payment', meaning it has closed or
    stopped paying. The last month in the data is excluded because it has no following month.
    Aggregating to loan-months first keeps replayed events and loans with many payments from inflating the window.
    """
    month_cols = columns(month_no="12 * year(emi_due_date) + month(emi_due_date)")
    valid_repayments = repayments.select(
        "loan_id", "days_past_due", *month_cols
    ).dropna(subset=["loan_id", "month_no"])
    bucket_expr = f"CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due < 0 THEN 'on_time' ELSE {DPD_BUCKET_EXPR} END"
    next_month_window = "PARTITION BY loan_id ORDER BY month_no RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    return (
        valid_repayments.groupBy("loan_id", "month_no")
        .agg(*columns(days_past_due="max(days_past_due)"))
        .select("loan_id", "month_no", *columns(from_bucket=bucket_expr))
        .select(
            "*",
            *columns(
                to_bucket=f"coalesce(max(from_bucket) OVER ({next_month_window}), 'no_payment')"
            ),
        )
        .filter(F.col("month_no") < valid_repayments.agg(F.max("month_no")).scalar())
        .groupBy("from_bucket", "to_bucket")
        .agg(*columns(loan_months="count(*)"))
        .selectExpr(
            "*",
            "loan_months / sum(loan_months) OVER (PARTITION BY from_bucket) AS roll_rate",
        )
    )
