"""Writes small hand-made credit tables for tests that state results by hand."""

from __future__ import annotations

from riskloom.sources.schemas import CREDIT_TABLES, SCHEMAS


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Every credit table in ``folder``; columns that a row doesn't name are null, unnamed tables empty."""
    for name in CREDIT_TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(row.get(f.name) for f in schema) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
