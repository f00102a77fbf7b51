"""Categorical encoders: shared level fitting, one-hot indicators, label codes.

Fitting returns a small, sorted level list per column (the only data that
reaches the driver); applying is a lazy projection, so the encoded table is
never materialised on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import named, status_text


def fit_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column, sorted by code point.

    All columns are fitted in one job: the text columns are unpivoted to
    ``(column, level)`` pairs and de-duplicated with a partial aggregate.
    """
    if not columns:
        return {}
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), named(c).cast("string").alias("level"))
        for c in columns])))
    rows = pairs.where(F.col("level").isNotNull()).distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_features(levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """``(column_level, indicator)`` for every level; null gives 0 everywhere."""
    out = []
    for column, values in levels.items():
        value = named(column)
        out += [(f"{column}_{level}", value.eqNullSafe(level).cast("int")) for level in values]
    return out


def fit_codes(df: DataFrame, column: str) -> dict[str, int]:
    """Label codes: distinct values with null as 'nan', sorted by code point."""
    rows = df.select(status_text(column).alias("level")).distinct().collect()
    return {level: i for i, level in enumerate(sorted(r["level"] for r in rows))}


def apply_codes(column: str, codes: dict[str, int]) -> Column:
    """Look a value up in a fitted code table (null counts as 'nan')."""
    if not codes:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for level, code in codes.items()
                             for x in (F.lit(level), F.lit(code))])
    return F.element_at(mapping, status_text(column)).cast("int")
