"""Reference implementations in plain SQL (DuckDB dialect), used to cross-check query results.

The statements favour obvious correctness over speed. They read the tables of a data directory
as views, through the shared definitions in ``logtally/sources/sql/shared_views.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def load_plain_sql(query: Callable) -> str | None:
    """Load a query's reference SQL from ``sql/<query name>.sql`` in its package, if present."""
    return _load_statement(query, "sql")


def load_partial_sql(query: Callable) -> str | None:
    """Load reference SQL that omits a query's location or secret token columns, if present."""
    return _load_statement(query, "partial.sql")


def with_shared_views(statement: str) -> str:
    """Wrap a statement so it can use shared views like ``archive``, ``traffic`` and ``recent``."""
    views_file = files("logtally.sources") / "sql" / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{statement})"


def _load_statement(query: Callable, extension: str) -> str | None:
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.{extension}"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
