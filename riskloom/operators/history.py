"""Ordered per-applicant history: gaps between successive dates, ranks.

A window partitioned by applicant would send every row of a busy applicant
to one task. Gaps only depend on the distinct date values of an applicant,
so they are computed on ``(applicant, date)`` groups, which a partial
aggregate builds before the shuffle and whose count per applicant is bounded
by the span of days, not by the number of rows. The result is joined back on
``(applicant, date)``.

Ranks need every row. They come from one range-partitioned sort, in which a
busy applicant lies in several partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskloom.functions.columns import named
from riskloom.operators.numbering import PART_SHIFT
from riskloom.session import ensure_checkpoint_dir


def distinct_value_gaps(df: DataFrame, group: str, order_col: str, id_col: str, *,
                        descending: bool) -> DataFrame:
    """One row per ``(group, order_col)`` with the gap to the preceding value.

    Rows are ordered by ``order_col`` (descending or ascending), ties by
    ``id_col``. The first row of each value gets the whole-number distance to
    the preceding distinct value (0 for the first value of the group); tied
    rows after it get 0. Returns ``group, order_col, _first_id, _gap, _n``.
    """
    values = (df.where(F.col(order_col).isNotNull())
                .groupBy(group, order_col)
                .agg(F.min(id_col).alias("_first_id"), F.count(F.lit(1)).alias("_n")))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy(group).orderBy(order)
    previous = F.lag(order_col).over(w)
    gap = F.coalesce(F.abs(F.col(order_col) - previous), F.lit(0)).cast("long")
    return values.withColumn("_gap", gap)


def ordered_gaps(df: DataFrame, group: str, order_col: str, id_col: str, gap_col: str, *,
                 descending: bool) -> DataFrame:
    """Add ``gap_col``: each row's distance to the previous row in its group.

    Ordering is ``order_col`` (descending or ascending), ties by ``id_col``
    ascending; the first row has gap 0 and tied rows after the first get 0.
    Rows with a null ``order_col`` get a null gap.
    """
    gaps = distinct_value_gaps(df, group, order_col, id_col, descending=descending)
    joined = df.join(gaps.drop("_n"), [group, order_col], "left")
    return (joined.withColumn(gap_col, F.when(F.col(id_col) == F.col("_first_id"), F.col("_gap"))
                                        .when(F.col("_first_id").isNotNull(), F.lit(0).cast("long")))
                  .drop("_first_id", "_gap"))


def _differs(column: pa.Array) -> np.ndarray:
    """Which values differ from the one before them; nulls are equal."""
    before, after = column.slice(0, len(column) - 1), column.slice(1)
    changed = pc.fill_null(pc.not_equal(before, after), True).to_numpy(zero_copy_only=False)
    both_null = pc.and_(before.is_null(), after.is_null()).to_numpy(zero_copy_only=False)
    return changed & ~both_null


@F.arrow_udf(LongType())
def _rank_in_part(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Positions from 1 within runs of equal values, over all batches of a sorted partition."""
    last, run = None, 0
    for columns in batches:
        columns = columns if isinstance(columns, tuple) else (columns,)
        n = len(columns[0])
        if not n:
            yield pa.array([], pa.int64())
            continue
        new = np.zeros(n, dtype=bool)
        new[0] = last != [c[0].as_py() for c in columns]
        for column in columns:
            new[1:] |= _differs(column)
        at = np.arange(n)
        ranks = at - np.maximum.accumulate(np.where(new, at, -run)) + 1
        last, run = [c[n - 1].as_py() for c in columns], int(ranks[-1])
        yield pa.array(ranks)


def _carried(parts: list) -> list[tuple[int, int]]:
    """Per sorted partition, how many rows of its first group lie in the partitions before it."""
    found, last, run = [], None, 0
    for part in parts:
        carried = run if part["_first"] == last else 0
        found.append((part["_part"], carried))
        # A group that fills its partition goes on from the one before.
        run = part["_run"] + (carried if part["_run"] == part["_n"] else 0)
        last = part["_last"]
    return found


def group_rank(df: DataFrame, group: str | list[str], order: list[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col``: the 1-based position (long) of each row within its group in the given order.

    Rows with a null group are a group too. The order must be total for a
    defined result (end it with a unique id). One range shuffle sorts the
    table by group and order, which splits even one very large group over many
    tasks; rows are then counted where they lie. Only what concerns the
    borders leaves a partition: its first and last group and how far the last
    one has come, one row a partition, from which the ranks that a group
    begins with in the next partition follow.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = [named(g) for g in ([group] if isinstance(group, str) else group)]
    keys = [g.asc() for g in groups] + list(order)
    ranked = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_rank", _rank_in_part(*groups)).withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    part = F.shiftright("_mid", PART_SHIFT)
    value = F.struct(*groups)
    borders = ranked.groupBy(part.alias("_part")).agg(
        F.min_by(value, "_mid").alias("_first"), F.max_by(value, "_mid").alias("_last"),
        F.max_by("_rank", "_mid").alias("_run"), F.count(F.lit(1)).alias("_n"))
    carried = df.sparkSession.createDataFrame(_carried(sorted(borders.collect(), key=lambda b: b["_part"])),
                                              "_part long, _carried long")
    in_first_group = F.col("_rank") == F.col("_mid") - F.shiftleft(part, PART_SHIFT) + 1
    rank = F.col("_rank") + F.when(in_first_group, F.col("_carried")).otherwise(0)
    return (ranked.withColumn("_part", part).join(F.broadcast(carried), "_part")
                  .select(*map(named, df.columns), rank.alias(rank_col)))
