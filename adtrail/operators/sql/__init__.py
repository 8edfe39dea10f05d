"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after
the tables. Tests run each job and its SQL on the same tables and compare the results."""

from __future__ import annotations

from importlib import resources


def names() -> list:
    """Job names that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
