"""Independent reference SQL for cross-checking query results.

A query function ``name`` may have a ``name.sql`` file next to its module. The SQL targets DuckDB, reads
views named after the source tables, and may use the CTEs defined in ``crosscheck.sql``. The library
never runs it; the tests compare each query's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_crosscheck_sql(query_fn: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query_fn)).with_name(f"{query_fn.__name__}.sql")
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` statement."""
    shared_ctes = Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql})"
