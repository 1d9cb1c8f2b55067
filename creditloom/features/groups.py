"""The three feature groups and the master table.

Every feature is computed from a single mart row, so the groups and the master table are all
projections of the mart and need no join or shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions import above, at_least, below, lookup, rounded

# Stress thresholds: the ratio below which outflows exceed inflows, and daily balance volatility in rupees.
LOW_CASH_FLOW = 1.0
VOLATILITY_SPIKE = 10000.0

# Ordinal encodings for the categorical columns; unlisted values map to null.
GRADE_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}
CHANNEL_SCORES = {"app": 4, "web": 3, "partner": 2, "agent": 1}
PRODUCT_SCORES = {"bnpl": 1, "personal": 2, "sme_working_capital": 3}
EMPLOYMENT_SCORES = {"salaried": 4, "self_employed": 3, "gig": 2, "unemployed": 1}
CITY_CODES = {"tier1": 3, "tier2": 2, "tier3": 1}
CASH_FLOW_SEGMENTS = {3: "healthy", 2: "neutral", 1: "stressed", 0: "distressed"}

# Buckets as (threshold, result) pairs; the first matching threshold applies.
CREDIT_BANDS = ((750, 5), (700, 4), (650, 3), (600, 2))
MAX_DPD_BUCKETS = ((7, 1), (30, 2), (60, 3))
CASH_FLOW_SCORES = ((1.3, 3), (1.0, 2), (0.8, 1))
AGE_SEGMENTS = ((25, "'young'"), (35, "'prime'"), (50, "'mature'"))


def _bucket_expr(condition_fn, buckets, default) -> str:
    return f"CASE {' '.join(f'WHEN {condition_fn(threshold)} THEN {result}' for threshold, result in buckets)} ELSE {default} END"


@dataclass(frozen=True)
class FeatureGroup:
    """A group of pass-through (`carried`) and `derived` mart columns. The store omits any listed in `unregistered`."""

    name: str
    description: str
    carried: tuple[str, ...]
    derived: dict[str, str]
    unregistered: tuple[str, ...]

    @property
    def expressions(self) -> list[str]:
        return [
            *self.carried,
            *(f"{expr} AS {name}" for name, expr in self.derived.items()),
        ]

    @property
    def features(self) -> list[str]:
        """Names of the registered features that the store serves for this group."""
        return [
            name
            for name in (*self.carried, *self.derived)
            if name not in self.unregistered
        ]

    def build(self, mart: DataFrame) -> DataFrame:
        """Build the group's feature table, with one row per mart row and a label column."""
        return mart.selectExpr(
            "customer_id", *self.expressions, "is_delinquent AS label"
        )


RISK = FeatureGroup(
    "risk_features",
    "Credit standing and repayment record",
    carried=(
        "credit_score_proxy",
        "avg_dpd",
        "max_dpd",
        "delinquent_emis",
        "total_shortfall",
        "partial_payment_rate",
        "total_emis",
    ),
    derived={
        "credit_band": _bucket_expr("credit_score_proxy >= {}".format, CREDIT_BANDS, 1),
        "delinquency_ratio": rounded("try_divide(delinquent_emis, total_emis)", 4),
        "max_dpd_bucket": f"IF(max_dpd = 0, 0, {_bucket_expr('max_dpd <= {}'.format, MAX_DPD_BUCKETS, 4)})",
        "avg_shortfall_per_emi": rounded("try_divide(total_shortfall, total_emis)", 2),
        "risk_grade_encoded": lookup("risk_grade", GRADE_CODES),
    },
    unregistered=("total_shortfall",),
)

_CASH_FLOW_SCORE = _bucket_expr(
    lambda threshold: at_least("avg_cash_flow_ratio", threshold), CASH_FLOW_SCORES, 0
)
_STRESS_POINTS = (
    "1.5D * max_spending_shocks",
    "2D * missed_bills",
    f"IF({below('avg_cash_flow_ratio', LOW_CASH_FLOW)}, 5 * (1 - avg_cash_flow_ratio), 0)",
    f"IF({above('avg_balance_volatility', VOLATILITY_SPIKE)}, 1.5D, 0)",
)

BEHAVIORAL = FeatureGroup(
    "behavioral_features",
    "Account balances, cash flow and signs of financial stress",
    carried=(
        "avg_balance",
        "avg_balance_volatility",
        "avg_cash_flow_ratio",
        "max_spending_shocks",
        "missed_bills",
    ),
    derived={
        "volatility_to_balance_ratio": rounded(
            "try_divide(avg_balance_volatility, avg_balance)", 4
        ),
        "cash_flow_segment": lookup(_CASH_FLOW_SCORE, CASH_FLOW_SEGMENTS),
        "cash_flow_score": _CASH_FLOW_SCORE,
        "stress_score": f"least({rounded(' + '.join(_STRESS_POINTS), 2)}, 10D)",
    },
    unregistered=("cash_flow_segment",),
)

_CATEGORIES = ("acquisition_channel", "primary_product", "employment_type", "city_tier")

ACQUISITION = FeatureGroup(
    "acquisition_features",
    "How the customer came, what they borrowed and who they are",
    carried=(*_CATEGORIES, "age", "income_monthly", "approved_count"),
    derived={
        "channel_risk_score": lookup("acquisition_channel", CHANNEL_SCORES),
        "product_risk_score": lookup("primary_product", PRODUCT_SCORES),
        "employment_score": lookup("employment_type", EMPLOYMENT_SCORES),
        "city_tier_encoded": lookup("city_tier", CITY_CODES),
        "income_k": rounded("income_monthly / 1000", 2),
        "age_segment": _bucket_expr("age < {}".format, AGE_SEGMENTS, "'senior'"),
    },
    unregistered=(*_CATEGORIES, "age", "income_monthly", "age_segment"),
)

GROUPS = {group.name: group for group in (RISK, BEHAVIORAL, ACQUISITION)}


def resolve_groups(names: Iterable[str]) -> list[FeatureGroup]:
    """Look up feature groups by name, ignoring duplicates. Raise ValueError on empty input or an unknown name."""
    unique_names = list(dict.fromkeys(names))
    if not unique_names or not set(unique_names) <= set(GROUPS):
        raise ValueError(
            f"feature groups must be among {list(GROUPS)}, not {unique_names}"
        )
    return [GROUPS[name] for name in unique_names]


def list_registered_features(group_names: Iterable[str] = tuple(GROUPS)) -> list[str]:
    return [
        feature for group in resolve_groups(group_names) for feature in group.features
    ]


def build_master_table(mart: DataFrame, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Select the numeric columns of all groups, the label, and any `extra_cols` from the mart."""
    feature_exprs = (expr for group in GROUPS.values() for expr in group.expressions)
    features_df = mart.selectExpr(
        "customer_id", *feature_exprs, "is_delinquent", *extra_cols
    )
    return features_df.drop(*_CATEGORIES, "cash_flow_segment", "age_segment")
