"""Reference SQL (DuckDB dialect) stating what a job returns, for tests of the jobs.

Each ``sql/<job>.sql`` file reads the raw tables as views under their own names
(``ratings``, ``users``, ...) and returns the rows the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` next to this module."""
    return resources.files("reelmart.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("reelmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
