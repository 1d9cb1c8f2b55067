"""Scalar expression builders for the business rules.

Each takes and returns Spark SQL strings, so rules read like ordinary SQL and run in the JVM, and a
wide projection is sent to Spark in one call rather than one per operator.
"""

from creditloom.functions.aggregates import merged_over, subtotals
from creditloom.functions.dates import (
    iso_date,
    month_label,
    month_text,
    quarter_label,
    year_text,
)
from creditloom.functions.draws import SEED, random_index, random_ticket, random_unit
from creditloom.functions.numbers import above, at_least, below, percent, rounded
from creditloom.functions.text import (
    columns,
    literal,
    lookup,
    names_where,
    one_of,
    rows_of,
)

__all__ = [
    "SEED",
    "above",
    "at_least",
    "below",
    "columns",
    "iso_date",
    "literal",
    "lookup",
    "merged_over",
    "month_label",
    "month_text",
    "names_where",
    "one_of",
    "percent",
    "quarter_label",
    "random_index",
    "random_ticket",
    "random_unit",
    "rounded",
    "rows_of",
    "subtotals",
    "year_text",
]
