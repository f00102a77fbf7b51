"""Distributed, gap-free row numbers in a global order.

A global ``row_number()`` window runs in one task. Instead the rows are
range-partitioned on the ordering (Spark samples the keys, so one hot key is
spread over several partitions when the order is total), sorted within each
partition and tagged with ``monotonically_increasing_id``, whose upper bits
are the partition index. The tagged result is checkpointed to the shared
checkpoint folder, so the per-partition counts and the final numbers come
from the same materialised data even if executors are lost. Only one count
per partition reaches the driver, and returns as a small broadcast table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

#: Upper bits of ``monotonically_increasing_id`` are the partition, the others the place in it.
PART_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based position in ``order`` over the whole table."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(*order_cols)
    tagged = ranged.sortWithinPartitions(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), PART_SHIFT)
    counts = sorted(tuple(r) for r in tagged.groupBy(part).agg(F.count(F.lit(1))).collect())
    ends = list(accumulate((n for _, n in counts), initial=0))
    offsets = spark.createDataFrame([(p, before) for (p, _), before in zip(counts, ends)], "_part long, _before long")
    local = F.col("_mid") - F.shiftleft(part, PART_SHIFT)
    return (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                  .withColumn(name, local + F.col("_before")).drop("_mid", "_part", "_before"))
