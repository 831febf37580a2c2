"""Reference SQL for the jobs, one file per job, over the landed tables as views.

Each statement says in plain SQL what its job returns; the tests run it in
DuckDB over the same small tables and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def free_text(name: str) -> bool:
    """Whether the statement leaves a free-wording ``text`` column out (its job's wording is its own)."""
    return "NULL AS text" in load(name)


def exact_names() -> list[str]:
    """Statements that state every column of their job's result."""
    return [n for n in names() if not free_text(n)]
