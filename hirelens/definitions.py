"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each is stored in the `sql` directory of its query's package and uses the simplest approach, such as
joining every month to every requisition. They serve as documentation and as test oracles for the
Spark jobs, and are not meant to run at scale.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether query `name` has a SQL definition. Estimates and models have none."""
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Return the SQL for `name` with its dependencies included, so that it needs only the raw tables."""
    return prepend_dependency_ctes(_load_sql_statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the SQL definitions that `statement` depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if has_sql_definition(name) and name not in ctes:
                collect_dependencies(_load_sql_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_sql_statements()[name]})"

    collect_dependencies(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
