"""Batch jobs: each takes (spark, table_folder) and returns a DataFrame.

``sql/`` holds reference SQL (DuckDB dialect) for the jobs whose result is
fully defined; each file states, independently of the Spark code, what the
job of the same name returns over the stored tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
