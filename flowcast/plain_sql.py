"""Reference SQL for the queries, written for DuckDB and independent of their Spark plans.

A query's SQL is in the file ``<name>.sql`` next to its module. It references the input tables by name and may use
the shared definitions in ``terms.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(query: Callable) -> str | None:
    """Return the complete SQL statement for ``query``, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / f"{query.__name__}.sql"
    if not sql_file or not sql_file.is_file():
        return None
    shared_sql = (resources.files("flowcast") / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
