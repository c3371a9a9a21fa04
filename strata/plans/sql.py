"""Access to the SQL statements kept beside the plan modules.

Each ``<name>.sql`` file states, in DuckDB's dialect over the raw tables
registered as views under their own names, what the query of that name
returns.  They serve as an independent statement of the results in tests.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files("strata.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every query with a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("strata.plans").iterdir()
        if p.name.endswith(".sql")
    )
