"""Load the DuckDB reference queries that define each job's expected output.

A job's query is in `sql/<job name>.sql` next to its module and reads views named after the input
tables. The queries favor clarity over performance, and the tests compare job output against them.
They may use the relations in `operators/sql/shared_relations.sql`, and the `$scored` placeholder,
which expands to the model computed from a relation named `counts`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

_SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def build_statement(query: str) -> str:
    """Prepend the shared relation definitions to a query and expand `$scored`."""
    shared_sql = (_SHARED_SQL_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    scored_sql = (_SHARED_SQL_DIR / "scored_counts.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})".replace(
        "$scored", f"(\n{scored_sql})"
    )


def read_query_file(module: ModuleType, name: str) -> str | None:
    """Return the contents of `sql/<name>.sql` next to a module, or None if it does not exist."""
    path = Path(inspect.getfile(module)).parent / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def get_job_sql(job: Callable[..., object]) -> str | None:
    """Return a job's reference query, or None if the job has no SQL equivalent."""
    query = read_query_file(inspect.getmodule(job), job.__name__)
    return build_statement(query) if query else None
