"""DuckDB reference implementations of the queries, written independently of the Spark code.

The statements expect the input tables to be registered as views. Each file declares its
dependencies in a line such as ``-- uses: series, bank_rows``.
"""

from __future__ import annotations

import re
from importlib.resources import files

from paytally.queries.sql.shorthand import expand_macros


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                _collect_dependencies(dependency, resolved)
        resolved[name] = expand_macros(re.sub(r"(?m)^ *--.*\n", "", sql))
    return resolved


def build_statement(name: str) -> str:
    """Build a self-contained SELECT statement for ``<name>.sql``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> set[str]:
    """Return all statement names. A statement named after a query produces that query's result."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
