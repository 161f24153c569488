"""Load the DuckDB statements stored next to the queries as `<name>.sql`, used to verify results independently.

A statement references the tables of a data folder by name. A `-- uses: a, b` line declares dependencies on
the results of other statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(step for dep in dependencies for step in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def list_statement_names() -> set[str]:
    """Return the names of all statements, both queries and their shared steps."""
    return set(_load_statements())


def build_duckdb_sql(name: str) -> str:
    """Build a standalone query for the statement `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
