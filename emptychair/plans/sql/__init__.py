"""Reference implementations of the jobs in DuckDB SQL. Tests compare job output against these queries.

A query can reference the input tables by name, as well as other queries declared in its ``uses`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *[
                    upstream
                    for dep in direct_deps
                    for upstream in _resolve_dependencies(dep)
                ],
                name,
            ]
        )
    )


def build_statement(name: str, query: str | None = None) -> str:
    """Build a self-contained SQL statement that selects the result of job ``name``, or runs ``query`` against it."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\n{query or f'SELECT * FROM {name}'}"
