"""Drift detection for applicant income and model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions import above, at_least, columns, month_label, rounded
from creditloom.operators.frames import unpivot_features
from creditloom.operators.quantiles import summarize
from creditloom.quality.checks import is_plausible_income
from creditloom.session import materialize

DECILES = [i / 10 for i in range(1, 10)]
# Standard population stability index (PSI) thresholds.
PSI_STATUS_EXPR = "CASE WHEN psi < 0.1D THEN 'stable' WHEN psi < 0.25D THEN 'watch' WHEN psi >= 0.25D THEN 'shifted' END"


def income_by_month(applications: DataFrame) -> DataFrame:
    """Compute exact monthly median income, with a plausibility flag and the ratio to the previous calendar month."""
    income_cols = columns(start="trunc(date(ts), 'month')", value="income_monthly")
    events = applications.select("event_id", *income_cols).distinct()
    monthly_stats = summarize(materialize(events.drop("event_id")), "start", [0.5])
    prev_month_window = "ORDER BY 12 * year(start) + month(start) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    report_cols = columns(
        month=month_label("start"),
        applications="n_rows",
        incomes="n_values",
        median_income_k="median",
        plausible=is_plausible_income("median"),
        ratio_to_previous=f"try_divide(median, max(median) OVER ({prev_month_window}))",
    )
    return monthly_stats.selectExpr("*", "quantiles[0] / 1000 AS median").select(
        *report_cols
    )


def compute_psi(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's PSI for the `is_later` rows, binned by the deciles of the remaining rows.

    Nulls and values equal to a bin edge get their own bins, so drift is detected even in a previously
    constant feature. Bin counts are smoothed by adding 0.5 so that an empty bin does not make the PSI
    infinite. `df` is scanned more than once.
    """
    values = unpivot_features(df, features, keep=["is_later"])
    values = values.select("feature", "is_later", *columns(value=rounded("value", 6)))
    deciles = summarize(values.filter("NOT is_later"), "feature", DECILES).select(
        "feature", "quantiles"
    )
    edge_checks = (
        f"int({compare(f'value - quantiles[{i}]', 0)})"
        for i in range(len(DECILES))
        for compare in (at_least, above)
    )
    bin_expr = f"IF(value IS NULL, -1, coalesce({' + '.join(edge_checks)}, 0))"
    share_exprs = {
        f"{period}_share": f"({period} + 0.5D) / sum({period} + 0.5D) OVER (PARTITION BY feature)"
        for period in ("earlier", "later")
    }
    psi_expr = "IF(sum(later) > 0, sum((later_share - earlier_share) * ln(later_share / earlier_share)), NULL)"
    # Broadcast the deciles: there is one row per feature regardless of input size.
    return (
        values.join(deciles.hint("broadcast"), "feature")
        .groupBy("feature", *columns(band=bin_expr))
        .agg(*columns(earlier="count_if(NOT is_later)", later="count_if(is_later)"))
        .select("*", *columns(share_exprs))
        .groupBy("feature")
        .agg(
            *columns(earlier_rows="sum(earlier)", later_rows="sum(later)", psi=psi_expr)
        )
        .select("*", *columns(verdict=PSI_STATUS_EXPR))
    )
