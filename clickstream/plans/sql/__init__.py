"""Reference SQL, one file per report, stating each report's result over the stored tables.

The files are written for DuckDB with each stored table registered as a
view under its own name; they read the raw tables (NULLs included) and
apply the same blank and parsing rules as the reports.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the available reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The text of reference query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
