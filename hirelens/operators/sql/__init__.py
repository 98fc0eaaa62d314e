"""DuckDB statements stating what each query returns, used to test the Spark jobs.

Each file is named for the query it states and reads the tables as views
under their own names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """All queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
