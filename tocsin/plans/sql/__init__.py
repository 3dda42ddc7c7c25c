"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements favour clear correctness over performance. Each file references the input tables by name. A
``-- uses: a, b`` directive includes ``a.sql`` and ``b.sql`` as CTEs with those names, and
``a as b`` substitutes ``a.sql`` for ``b`` in all subsequent references.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str) -> None:
        if alias in ctes:
            return
        for directive in re.findall(
            r"(?m)^-- uses: (.+)$", _read_sql_file(statement_name)
        ):
            for dependency in directive.split(", "):
                add_cte(
                    dependency.partition(" as ")[0], dependency.rpartition(" as ")[2]
                )
        ctes[alias] = _read_sql_file(statement_name)

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
