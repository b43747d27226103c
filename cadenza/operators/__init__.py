"""The analyses, one module per subject.

Many analyses ship a reference formulation in plain SQL (``<name>.sql`` in
this folder, written for DuckDB over the raw tables registered as views
under their own names).  The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL of analysis ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
