"""Finds features that repeat each other, by their correlation over the applicants that have both.

Each task adds up the sums of all pairs with a few matrix products, so a pass
over the matrix costs one row per task and pair. Sums lose digits where a
feature hardly varies among the applicants of a pair, beside an outlier that
only others have. A second pass therefore measures every pair that may count
from its own means, which the first pass has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.matrix import candidate_matrix, kept_features

LEAST = 0.95
#: What the first pass may be off by, and the share of a feature's spread below which it isn't trusted.
_MARGIN, _NARROW = 0.01, 1e-6
#: Differences below this share of the values are rounding.
ROUNDING = 1e-9
_PAIRS_AT_ONCE = 200


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """A column of numbers per feature, NaN where there is none."""
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns])


def _emitted(a: np.ndarray, b: np.ndarray, **sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *map(pa.array, sums.values())], ["a", "b", *sums])


def _pair_sums(middle: np.ndarray, spread: np.ndarray):
    """Sums over the rows that have both features of a pair, in units of their spread around the middle."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = total = square = both = 0
        for batch in batches:
            values = (_rows(batch) - middle) / spread
            here = (~np.isnan(values)).astype(np.float64)
            values = np.nan_to_num(values)
            n, total = n + here.T @ here, total + values.T @ here
            square, both = square + (values ** 2).T @ here, both + values.T @ values
        if isinstance(n, np.ndarray):
            a, b = np.triu_indices(len(n), 1)
            yield _emitted(a, b, n=n[a, b], ta=total[a, b], tb=total[b, a], qa=square[a, b], qb=square[b, a], ab=both[a, b])
    return add


def _close_sums(a: np.ndarray, b: np.ndarray, mean_a: np.ndarray, mean_b: np.ndarray):
    """The same for chosen pairs around the means of each, with the range of the values."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((6, len(a)))
        low, high = np.full((2, len(a)), np.inf), np.full((2, len(a)), -np.inf)
        for batch in batches:
            values = _rows(batch)
            for k in range(0, len(a), _PAIRS_AT_ONCE):
                own = slice(k, k + _PAIRS_AT_ONCE)
                x, y = values[:, a[own]], values[:, b[own]]
                here = ~(np.isnan(x) | np.isnan(y))
                for side, v in enumerate((x, y)):
                    low[side, own] = np.minimum(low[side, own], np.where(here, v, np.inf).min(axis=0))
                    high[side, own] = np.maximum(high[side, own], np.where(here, v, -np.inf).max(axis=0))
                x, y = np.where(here, x - mean_a[own], 0), np.where(here, y - mean_b[own], 0)
                sums[:, own] += [here.sum(axis=0), x.sum(axis=0), y.sum(axis=0), (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)]
        if len(a):
            yield _emitted(a, b, **dict(zip(("n", "ta", "tb", "qa", "qb", "ab"), sums)), la=low[0], lb=low[1], ha=high[0], hb=high[1])
    return add


_SUMS = ("n", "ta", "tb", "qa", "qb", "ab")
_KIND = "a long, b long, " + ", ".join(f"{c} double" for c in _SUMS)


def _with_correlation(sums: DataFrame) -> DataFrame:
    """Adds ``va`` and ``vb``, the variances, and ``r``, null where either is 0."""
    return sums.withColumns({"va": F.expr("qa / n - pow(ta / n, 2)"), "vb": F.expr("qb / n - pow(tb / n, 2)")}) \
               .withColumn("r", F.expr("case when va > 0 and vb > 0 then (ab / n - ta / n * tb / n) / (sqrt(va) * sqrt(vb)) end"))


def correlated_columns(rows: DataFrame, columns: list[str], least: float = LEAST) -> DataFrame:
    """``a, b, n, r``: the places in ``columns`` of each pair that correlates by ``least`` or more, either way.

    Only rows with a finite number in both columns count. A pair has no
    correlation over fewer than two rows, or if either column is constant there.
    """
    rows = rows.selectExpr(*[f"case when abs({c}) < double('infinity') then double({c}) end as {c}" for c in columns])
    facts = rows.selectExpr(*[f"{f}({c})" for f in ("avg", "stddev_pop") for c in columns]).first()
    middle, spread = (np.array([v or 0.0 for v in facts[k:k + len(columns)]]) for k in (0, len(columns)))
    spread = np.where(spread > 0, spread, 1.0)
    first = rows.mapInArrow(_pair_sums(middle, spread), _KIND).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in _SUMS]).where("n > 1")
    narrow = " or ".join(f"v{s} < {_NARROW} * (1 + pow(t{s} / n, 2))" for s in "ab")
    # At most one row per pair of features.
    near = _with_correlation(first).where(f"abs(r) >= {least - _MARGIN} or {narrow}").selectExpr("a", "b", "ta / n as ma", "tb / n as mb").toPandas()
    a, b = near["a"].to_numpy(), near["b"].to_numpy()
    close = _close_sums(a, b, middle[a] + spread[a] * near["ma"].to_numpy(), middle[b] + spread[b] * near["mb"].to_numpy())
    exact = rows.mapInArrow(close, _KIND + ", la double, lb double, ha double, hb double").groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.min(f"l{s}").alias(f"l{s}") for s in "ab"], *[F.max(f"h{s}").alias(f"h{s}") for s in "ab"])
    varied = " and ".join(f"h{s} - l{s} > {ROUNDING} * greatest(abs(l{s}), abs(h{s}))" for s in "ab")
    return _with_correlation(exact).where(f"n > 1 and {varied} and abs(r) >= {least}") \
        .selectExpr("a", "b", "cast(n as long) as n", "greatest(-1d, least(1d, r)) as r")


def correlated_matrix_features(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of kept matrix features that correlate by 0.95 or more, either way, over the training applicants."""
    c = candidate_matrix(spark, base)
    kept = sorted(kept_features(c))
    found = correlated_columns(c.wide.where(F.col("split") == "train"), [c.column(f) for f in kept])
    names = F.lit(kept)
    return found.select(F.get(names, F.col("a").cast("int")).alias("feature_a"), F.get(names, F.col("b").cast("int")).alias("feature_b"),
                        F.col("n").alias("applicants"), F.col("r").alias("correlation"))
