"""The credit-risk jobs, composed from the operators.

Every job is a function ``(spark, folder) -> DataFrame`` where ``folder``
holds the credit tables as ``<name>.parquet``. Jobs with a DuckDB
statement of their result ship it as ``plans/sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states the result of job ``name``."""
    return resources.files("riskloom.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("riskloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
