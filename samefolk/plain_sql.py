"""Reference DuckDB SQL implementations of the jobs, for validating results on small datasets.

Each statement lives in a ``sql`` folder beside its job and is written for clarity, not speed.
A ``-- uses: a, b`` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    dependencies = uses_match[1].split(", ") if uses_match else []
    return [
        cte_name
        for dependency in dependencies
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
