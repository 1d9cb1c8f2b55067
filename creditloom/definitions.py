"""Reference DuckDB SQL definitions that the tests compare query results against.

Definitions live in each package's `sql` directory, one file per result, and favour clarity over speed.
A first line of `-- uses: a, b` declares the other definitions that a file reads as tables. A `{name}`
placeholder inlines a definition as a subquery, so it sees any input table the file has redefined.
"""

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    return sorted(_files())


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement over the input tables, with the definition's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        sql = re.sub(
            r"\{([a-z_]+)\}", lambda match: f"({build_definition_sql(match[1])})", sql
        )
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
