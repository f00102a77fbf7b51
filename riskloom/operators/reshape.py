"""Wide-to-long reshaping and star joins on one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, keys: list[str], features: list[tuple[str, Column]],
            value_type: str = "double", feature_col: str = "feature",
            value_col: str = "value") -> DataFrame:
    """One row per key and feature from named value expressions.

    Feature names are literals, so levels with dots, spaces or case-only
    differences never become column names. The reshaping is a generator in
    the same stage as the projection; nothing is shuffled.
    """
    if not features:
        return df.select(*keys, F.lit(None).cast("string").alias(feature_col),
                         F.lit(None).cast(value_type).alias(value_col)).where(F.lit(False))
    names = F.lit([name for name, _ in features])
    pairs = F.transform(F.array(*[expr for _, expr in features]).cast(f"array<{value_type}>"),
                        lambda value, i: F.struct(F.get(names, i).alias(feature_col), value.alias(value_col)))
    return df.select(*keys, F.inline(pairs))


def attach(base: DataFrame, key: str, parts: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join per-key tables onto ``base``, prefixing their non-key columns.

    Each part must hold at most one row per key (they are aggregates), so the
    joins never multiply rows. The parts come out of aggregations hashed on
    the key, so the sort-merge joins reuse that partitioning; adaptive
    execution turns a small part into a broadcast.
    """
    out = base
    for part, prefix in parts:
        renamed = part.select(F.col(key), *[F.col(f"`{c}`").alias(prefix + c)
                                            for c in part.columns if c != key])
        out = out.join(renamed, key, "left")
    return out
