"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

from __future__ import annotations

from importlib.resources import files


def get_query(job_name: str) -> str:
    """Return the reference SQL query for ``job_name``."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
