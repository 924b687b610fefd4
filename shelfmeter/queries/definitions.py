"""SQL definitions of the queries, in the DuckDB dialect.

A definition references input tables and other definitions by name.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def build_standalone_sql(sql: str) -> str:
    """Return `sql` as a single statement with every definition it depends on included as a CTE."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in _load_sql_definitions() and name not in dependencies:
                collect_dependencies(_load_sql_definitions()[name])
                dependencies[name] = _load_sql_definitions()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": sql}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"


def get_query_sql(name: str) -> str:
    """Return the standalone SQL that computes the query `name` from the input tables."""
    return build_standalone_sql(_load_sql_definitions()[name])


def list_definition_names() -> set[str]:
    """Return the names of the queries and shared CTEs that have a SQL definition."""
    return set(_load_sql_definitions())
