"""wareshift: warehouse stock and staff-shift analytics on Spark DataFrames.

The package turns raw extracts of a stock and rostering database into
validated tables and reports:

* ``sources``   – explicit schemas for the raw tables and snapshot folders.
* ``functions`` – column expressions shared by every job (minute rounding,
  text comparison, row keys, strict date parsing, age).
* ``operators`` – reusable relational building blocks (latest row per key,
  binned interval joins, ordered conflict resolution, dense numbering).
* ``plans``     – the domain queries as pure functions of DataFrames.
* ``streaming`` – Structured Streaming versions of the loaders and audits.
* ``jobs``      – entry points of the form ``job(spark, folder)`` that read
  the raw tables from ``folder`` and return the result DataFrame.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
