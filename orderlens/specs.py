"""Reference SQL that defines each query's expected result, run by the tests in DuckDB.

Each SQL file is stored next to its query's code and named after the query function. The SQL favors
clear correctness over performance and may use the views in ``shared_views.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/**/*.sql")}


def list_specified_queries() -> list[str]:
    """Return the names of the query functions that have reference SQL."""
    return sorted(_find_sql_files())


def with_shared_views(statement: str) -> str:
    """Prepend the shared views so that the statement depends only on the base tables."""
    views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement})"


def load_specification(query_name: str) -> str:
    """Return the reference SQL for the named query function, including the shared views."""
    return with_shared_views(_find_sql_files()[query_name].read_text(encoding="utf-8"))
