"""Reference SQL (DuckDB dialect) for cross-checking the results of the corpus queries."""

from collections.abc import Callable
from importlib.resources import files


def load_corpus_sql(query: Callable) -> str | None:
    """Read the SQL file named after ``query``, or return None if it has no SQL equivalent."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
