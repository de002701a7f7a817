"""DuckDB reference queries for cross-checking the jobs, written against views named after the input tables.

`sql/<job>.sql` holds one job's query. A `{{name}}` placeholder expands to another job's query or to a shared
fragment in `sql/parts/`. The queries favour simplicity over scalability, so their logic is independent of the
Spark code they are tested against.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_cross_checked_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def render_cross_check_sql(name: str) -> str:
    """Return the named query with all placeholders expanded recursively."""
    job_file = _SQL_DIR / f"{name}.sql"
    template = (
        job_file if job_file.is_file() else _SQL_DIR / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{render_cross_check_sql(match[1])}",
        template,
    )
