"""Independent reference implementations of each query in plain DuckDB SQL.

The files live in a `sql` directory next to each package's queries. They favor readability over
scalability, and the tests compare the Spark jobs against them. No job runs them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_PATH = _PACKAGE_DIR / "sources" / "sql" / "parsed_inputs.sql"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path != _SHARED_SQL_PATH
    }


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_find_sql_files())


def with_parsed_input_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT so that it can run against the input tables."""
    return f"{_SHARED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def statement(name: str) -> str:
    """Return the SQL for the named reference query, including the shared CTEs."""
    return with_parsed_input_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))
