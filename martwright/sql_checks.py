"""DuckDB reference queries for validating the results of the Spark jobs on small datasets.

Each package keeps them in its ``sql`` folder, one file per result. They favour readability
over performance, and may reference each other by file name.
"""

import re
from functools import cache
from pathlib import Path


def statement(name: str) -> str:
    """Return a self-contained query over the staged tables, with its dependencies prepended as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_load_statements()[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"


def list_statement_names() -> list[str]:
    return sorted(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
