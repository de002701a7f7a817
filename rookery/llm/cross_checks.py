"""Naive reference implementations in DuckDB SQL over a `documents` view, used to cross-check results."""

from importlib.resources import files


def load_cross_check_sql(job_name: str) -> str:
    """Load the reference query for a built-in job from `sql/`."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
