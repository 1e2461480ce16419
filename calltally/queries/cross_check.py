"""Reference implementations of the queries, in plain DuckDB SQL over views named after the input tables.

The SQL favours readability over performance, and the tests compare each query against it. A first line of
``-- uses: a, b`` includes the named statements as CTEs.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Build the full SQL statement for ``name``, including its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_USES_PREFIX):
            dependencies, _, sql = sql.removeprefix(_USES_PREFIX).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        statements[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
