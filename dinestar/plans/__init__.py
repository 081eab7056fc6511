"""Runnable jobs.

Every job is a function ``job(spark, tables_dir, ...)`` that reads the input
tables from ``tables_dir`` (``<name>.parquet`` per table), does its work on
Spark, writes what it must write under the warehouse
(:func:`dinestar.session.warehouse_dir`) and returns the answer as a
DataFrame.  Jobs whose answer can be stated in SQL carry that SQL beside
them in ``plans/sql/<job>.sql``, written for DuckDB over views named after
the input tables; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files("dinestar.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("dinestar.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
