"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` computes the query ``<name>`` with plain joins and
windows over views named after the raw tables.  They are the independent
statement the Spark plans are tested against: the pair queries, for
example, use a plain self join where the plans use the binned join.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("wareshift.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("wareshift.plans") / "sql" / f"{name}.sql").read_text()
