"""Reference SQL for several reports, row by row and in exact integer rounding.

Each file states in plain SQL what one report returns over the default window.
The tests run them with DuckDB over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
