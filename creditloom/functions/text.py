"""Helpers for building Spark SQL literals, lookups and other small expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape opening braces too, since Spark applies `${...}` variable substitution even inside string literals.
ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def literal(value) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, as a bare `1.5` would parse as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, list | tuple):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def one_of(value: str, allowed: Iterable) -> str:
    """Build an IN predicate on `value`. Null input yields null, but an empty `allowed` always yields false."""
    in_list = ", ".join(map(literal, allowed))
    return f"{value} IN ({in_list})" if in_list else "false"


def lookup(value: str, mapping: Mapping, otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up `value` in a static mapping."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an expression for the sorted array of names whose condition is true."""
    name_exprs = (
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({', '.join(name_exprs)}))"


def rows_of(records: Iterable[Mapping[str, str]]) -> str:
    """Build an `inline` call that explodes each input row into one row per record of named expressions."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in record.items())
        for record in records
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def columns(
    expressions: Mapping[str, str] | None = None, **named_exprs: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{value} AS `{name}`")
        for name, value in {**(expressions or {}), **named_exprs}.items()
    ]
