"""The 25 data quality checks, grouped into three suites. All row-level checks on a table run in a single scan."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions import columns, literal, rows_of
from creditloom.operators.quantiles import compute_medians


class RowCheck(NamedTuple):
    """A row-level check on one column. The SQL predicate `rule` must be true for every row; null counts as a failure."""

    name: str
    column: str
    rule: str

    @property
    def is_broken(self) -> str:
        return f"({self.rule}) IS NOT TRUE"


def not_null(name: str, column: str) -> RowCheck:
    return RowCheck(name, column, f"{column} IS NOT NULL")


def is_number(name: str, column: str) -> RowCheck:
    return RowCheck(name, column, f"{column} IS NOT NULL AND NOT isnan({column})")


def in_range(
    name: str,
    column: str,
    low: float,
    high: float = float("inf"),
    allow_null: bool = False,
) -> RowCheck:
    """Build an inclusive range check. NaN always fails because Spark orders it above infinity."""
    rule = f"{column} BETWEEN {literal(low)} AND {literal(high)}"
    return RowCheck(name, column, f"{rule} OR {column} IS NULL" if allow_null else rule)


# Check names, as shown in the validation report, and their thresholds.
RISK_CHECKS = (
    not_null("no_null_customer_id", "customer_id"),
    is_number("no_null_credit_score", "credit_score_proxy"),
    is_number("no_null_avg_dpd", "avg_dpd"),
    in_range("credit_score_in_range", "credit_score_proxy", 150, 1100),
    in_range("avg_dpd_non_negative", "avg_dpd", 0),
    in_range("delinquency_ratio_0_1", "delinquency_ratio", 0, 1.01, allow_null=True),
    in_range("risk_grade_encoded_1_5", "risk_grade_encoded", 1, 5),
    in_range("max_dpd_bucket_0_4", "max_dpd_bucket", 0, 4),
    RowCheck("label_is_binary", "label", "label IN (0, 1)"),
)
LABEL_PRESENCE_CHECKS = {
    "label_not_all_zeros": "count_if(label = 1) > 0",
    "label_not_all_ones": "count_if(label = 0) > 0",
}
BEHAVIORAL_CHECKS = (
    is_number("no_null_balance", "avg_balance"),
    is_number("no_null_cash_flow", "avg_cash_flow_ratio"),
    in_range("balance_positive", "avg_balance", 0),
    in_range("volatility_non_negative", "avg_balance_volatility", 0),
    in_range("stress_score_0_10", "stress_score", 0, 10),
    in_range("cash_flow_score_0_3", "cash_flow_score", 0, 3),
    in_range("spending_shocks_positive", "max_spending_shocks", 0),
    in_range("missed_bills_positive", "missed_bills", 0),
)
INCOME_CHECK = RowCheck(
    "income_k_positive", "income_k", "income_k > 0 AND NOT isnan(income_k)"
)
EXPECTED_COLUMNS = (
    "customer_id",
    "credit_score_proxy",
    "avg_dpd",
    "max_dpd",
    "delinquency_ratio",
    "stress_score",
    "cash_flow_score",
    "risk_grade_encoded",
    "channel_risk_score",
    "income_k",
    "is_delinquent",
)
MIN_ROWS = 100
PLAUSIBLE_MEDIAN_INCOME_K = (10, 500)


def is_plausible_income(median_income_k: str) -> str:
    return "({} BETWEEN {} AND {}) IS TRUE".format(
        median_income_k, *PLAUSIBLE_MEDIAN_INCOME_K
    )


def check_risk(risk: DataFrame) -> DataFrame:
    """Run the nine row-level risk checks and verify that both labels are present."""
    return _run_checks(risk, RISK_CHECKS, LABEL_PRESENCE_CHECKS)


def check_behavioral(behavioral: DataFrame) -> DataFrame:
    """Run the eight row-level behavioral checks."""
    return _run_checks(behavioral, BEHAVIORAL_CHECKS, {})


def check_master(master: DataFrame) -> DataFrame:
    """Check a stored master table's schema, uniqueness, row count and drift, reporting each `observed` value.

    Missing columns are treated as all null, so every check still produces a result.
    """
    missing_cols = [name for name in EXPECTED_COLUMNS if name not in master.columns]
    df = master.selectExpr("*", *(f"double(NULL) AS {name}" for name in missing_cols))
    violation_count_exprs = {
        "all_expected_cols_present": str(len(missing_cols)),
        "no_duplicate_customers": "count(*) - count(DISTINCT customer_id)",
        "no_all_null_rows": f"count_if({' AND '.join(f'{name} IS NULL' for name in df.columns)})",
        INCOME_CHECK.name: f"count_if({INCOME_CHECK.is_broken})",
    }
    median = literal(compute_medians(df, ["income_k"])["income_k"])
    observed_exprs = violation_count_exprs | {
        "row_count_above_100": "count(*)",
        "income_median_plausible": f"double({median})",
    }
    pass_conditions = {name: f"{name} = 0" for name in violation_count_exprs} | {
        "row_count_above_100": f"row_count_above_100 >= {MIN_ROWS}",
        "income_median_plausible": is_plausible_income("income_median_plausible"),
    }
    report_rows = (
        {
            "check_name": literal(name),
            "passed": pass_conditions[name],
            "observed": f"double({name})",
        }
        for name in observed_exprs
    )
    return df.agg(*columns(observed_exprs)).selectExpr(rows_of(report_rows))


def find_failing_customers(master: DataFrame) -> DataFrame:
    """Return one row per customer and failed row-level check, with the invalid value."""
    checks = (*RISK_CHECKS, *BEHAVIORAL_CHECKS, INCOME_CHECK)
    results_expr = rows_of(
        {
            "check_name": f"IF({check.is_broken}, {literal(check.name)}, NULL)",
            "bad_value": f"try_cast({check.column} AS DOUBLE)",
        }
        for check in checks
    )
    results_df = master.withColumnRenamed("is_delinquent", "label").selectExpr(
        "customer_id", results_expr
    )
    return results_df.filter("check_name IS NOT NULL")


def _run_checks(
    df: DataFrame, row_checks: Sequence[RowCheck], table_checks: dict[str, str]
) -> DataFrame:
    """Return `check_name`, `passed` and `failing_rows` (null for table-level checks) for each check."""
    violation_count_exprs = {
        check.name: f"count_if({check.is_broken})" for check in row_checks
    }
    report_rows = [
        {"check_name": literal(name), "passed": f"{name} = 0", "failing_rows": name}
        for name in violation_count_exprs
    ]
    report_rows += [
        {"check_name": literal(name), "passed": name, "failing_rows": "bigint(NULL)"}
        for name in table_checks
    ]
    return df.agg(*columns(violation_count_exprs | table_checks)).selectExpr(
        rows_of(report_rows)
    )
