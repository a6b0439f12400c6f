"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named
after the landed tables. Tests run each statement and compare it with the job."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
