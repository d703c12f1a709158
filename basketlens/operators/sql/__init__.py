"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each ``<query>.sql`` file is the plain-SQL definition of one query over the raw
tables; the shared household CTEs in ``_household_base.sql`` come first. Tests run
these definitions with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_BASE = "_household_base.sql"


def available() -> list[str]:
    """Names of the queries that have a reference definition."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The full reference SQL of query ``name``."""
    base = resources.files(__name__).joinpath(_BASE).read_text()
    body = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return base + "\n" + body
