"""Reference SQL queries for validating job results against a second engine.

Each package stores DuckDB queries in its `sql` directory, one file per result. A query references
raw feeds by name and declares its dependencies on other results in a `-- uses:` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> set[str]:
    return set(_load_sql_definitions())


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_lines = re.findall(
            r"^-- uses: (.+)$", _load_sql_definitions()[current], re.MULTILINE
        )
        dependencies[current] = [
            dependency for line in uses_lines for dependency in line.split(", ")
        ]
        pending += dependencies[current]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
