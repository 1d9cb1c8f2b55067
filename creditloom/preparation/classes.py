"""Binary class counts before and after splitting and balancing."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions import columns, percent, rounded
from creditloom.preparation.matrix import LABEL, model_matrix
from creditloom.session import create_small_df

TEST_FRACTION = 0.2


class ClassCounts(NamedTuple):
    """Row counts of the positive (delinquent) and negative classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        return cls(
            *df.selectExpr(f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)").first()
        )

    @property
    def minority(self) -> int:
        """The label of the minority class, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def synthetic_rows(self) -> int:
        """The number of rows added by oversampling, which requires at least two minority rows."""
        return max(self) - min(self) if min(self) >= 2 else 0

    @property
    def positive_weight(self) -> float | None:
        """The positive class weight that balances the classes, rounded half up to two decimals."""
        return (
            (200 * self.negatives + self.positives) // (2 * self.positives) / 100
            if self.positives
            else None
        )

    def split(
        self, test_fraction: float = TEST_FRACTION
    ) -> tuple["ClassCounts", "ClassCounts"]:
        """Return the train and test counts of a stratified split."""
        test_counts = ClassCounts(
            *(math.floor(count * test_fraction + 0.5) for count in self)
        )
        return (
            ClassCounts(
                self.positives - test_counts.positives,
                self.negatives - test_counts.negatives,
            ),
            test_counts,
        )

    def balanced(self) -> "ClassCounts":
        return ClassCounts(max(self), max(self)) if self.synthetic_rows else self

    def require_both(self) -> "ClassCounts":
        if not all(self):
            raise ValueError(f"training needs rows of both classes, not {self}")
        return self


def class_balance(master_df: DataFrame) -> DataFrame:
    """Report the class balance at each preparation stage. Later stages are derived from counts, not executed."""
    complete_counts = ClassCounts.of(model_matrix(master_df).filter("is_complete"))
    train_counts, test_counts = complete_counts.split()
    counts_by_stage = {
        "master": ClassCounts.of(master_df),
        "complete": complete_counts,
        "train": train_counts,
        "test": test_counts,
        "balanced_train": train_counts.balanced(),
    }
    rows = [
        (stage, *counts, counts.positive_weight)
        for stage, counts in counts_by_stage.items()
    ]
    schema = "stage string, positives bigint, negatives bigint, class_weight double"
    report_df = create_small_df(master_df.sparkSession, rows, schema)
    pct_cols = columns(
        positive_pct=rounded(percent("positives", "positives + negatives"), 1)
    )
    return report_df.select(
        "stage", "positives", "negatives", *pct_cols, "class_weight"
    )
