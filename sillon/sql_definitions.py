"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` directory next to the code it describes. They are written for readability rather
than for scale, and the tests compare the Spark results against them. A file can declare dependencies on
others in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _load_sql_files()[name], flags=re.MULTILINE
    )
    direct_deps = [dep.strip() for line in uses_lines for dep in line.split(",")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the source tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
