"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB's dialect over the
tables registered as views under their own names, what the Spark query of
the same name returns.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("lexigraph.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    folder = resources.files("lexigraph.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
