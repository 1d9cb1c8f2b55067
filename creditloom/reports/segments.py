"""Profitability analysis by portfolio segment."""

from pyspark.sql import DataFrame

from creditloom.functions import columns, rounded

TENURE_BAND_EXPR = """CASE WHEN loan_tenure_months < 12 THEN 'under_12'
    WHEN loan_tenure_months BETWEEN 12 AND 18 THEN '12_18'
    WHEN loan_tenure_months BETWEEN 24 AND 36 THEN '24_36' ELSE 'other' END"""


def compute_product_tenure_profitability(mart: DataFrame) -> DataFrame:
    """Compute customer count, delinquency and return by product and tenure band."""
    metric_cols = columns(
        customers="count(*)",
        delinquency_pct="100 * avg(is_delinquent)",
        avg_return="avg(risk_adjusted_return)",
        total_return="sum(risk_adjusted_return)",
        loss_making="avg(risk_adjusted_return) < 0",
    )
    return mart.groupBy("primary_product", *columns(tenure_band=TENURE_BAND_EXPR)).agg(
        *metric_cols
    )


def find_unprofitable_segments(mart: DataFrame) -> DataFrame:
    """Find every combination of grade, product, channel and tenure band with a negative total return.

    Rolled-up dimensions are labelled '(all)'. The mart is pre-aggregated to the finest segment grain,
    so the cube's 16x row expansion applies to segments rather than customers.
    """
    categorical_dims = {
        name: f"coalesce({name}, '(null)')"
        for name in ("risk_grade", "primary_product", "acquisition_channel")
    }
    dimensions = categorical_dims | {"tenure_band": TENURE_BAND_EXPR}
    partial_aggs = (
        mart.filter("risk_adjusted_return IS NOT NULL")
        .groupBy(*columns(dimensions))
        .agg(
            *columns(
                size="count(*)",
                bad="sum(is_delinquent)",
                earned="sum(risk_adjusted_return)",
            )
        )
    )
    total_cols = columns(
        customers="sum(size)",
        delinquent="sum(bad)",
        total_return=rounded("sum(earned)", 2),
        is_everyone=f"grouping_id() = {2 ** len(dimensions) - 1}",
    )
    unprofitable_df = (
        partial_aggs.cube(*dimensions)
        .agg(*total_cols)
        .filter("total_return < 0 AND NOT is_everyone")
    )
    label_cols = columns({name: f"coalesce({name}, '(all)')" for name in dimensions})
    avg_cols = columns(avg_return="total_return / customers")
    return unprofitable_df.select(
        *label_cols, "customers", "delinquent", "total_return", *avg_cols
    )
