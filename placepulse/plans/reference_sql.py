"""Reference SQL for the queries whose result SQL can state exactly.

Each ``.sql`` file in ``sql/`` is named for the query it checks and runs on
DuckDB over the same Parquet tables registered as views under their names.
Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Query names that have reference SQL."""
    folder = resources.files("placepulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("placepulse.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
