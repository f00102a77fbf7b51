"""Totals of many number columns at once, for tables that are several hundred columns wide.

An aggregate with a few expressions per column becomes code too large for the
JVM to compile, and each row then costs many times what its numbers do. Here
each task adds up whole batches of rows, and one small row per group and column
leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COUNTS = ("n", "present", "infinite")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of one task; the first column of ``batches`` is the group."""
    found: dict[object, list[np.ndarray]] = {}
    for batch in batches:
        groups = batch.column(0).dictionary_encode("encode")
        codes = groups.indices.to_numpy(zero_copy_only=False)
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in batch.columns[1:]])
        for code, group in enumerate(groups.dictionary.to_pylist()):
            own = values[codes == code]
            present, finite = ~np.isnan(own), np.isfinite(own)
            here = [np.full(own.shape[1], len(own)), present.sum(axis=0), (present & ~finite).sum(axis=0),
                    np.where(finite, own, 0.0).sum(axis=0)]
            found[group] = [a + b for a, b in zip(found[group], here)] if group in found else here
        kind = batch.schema.field(0).type
    for group, (n, present, infinite, total) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([group] * len(n), kind), pa.array(np.arange(len(n), dtype=np.int32)),
             *(pa.array(c.astype(np.int64)) for c in (n, present, infinite)), pa.array(total)],
            ["group", "place", *_COUNTS, "total"])


def column_totals(rows: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """``group, place, n, present, infinite, total, mean`` for each group and each place in ``columns``.

    Counts the rows, those with a number and those with an infinite one. Total
    and mean are those of the finite numbers, the mean null without any. NaN is
    no number.
    """
    kind = T.StructType([T.StructField("group", rows.schema[group].dataType), T.StructField("place", T.IntegerType()),
                         *[T.StructField(c, T.LongType()) for c in _COUNTS], T.StructField("total", T.DoubleType())])
    finite = F.col("present") - F.col("infinite")
    return (rows.select(group, *columns).mapInArrow(_totals, kind).groupBy("group", "place")
                .agg(*[F.sum(c).alias(c) for c in (*_COUNTS, "total")])
                .select("group", "place", *_COUNTS, "total", F.when(finite > 0, F.col("total") / finite).alias("mean")))
