"""Deduplication and quarantine of history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import named
from riskloom.sources.schemas import COPY_KEYS, UNIQUE_ROW_TABLES


def dealt(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` dealt by ``keys`` over all shuffle partitions, which adaptive execution then leaves apart.

    It goes by bytes, and monthly records pack so well that a task would be
    given tens of millions of them to hold in memory.

    Deal a history by contract or loan before it is aggregated by applicant: the
    records of one then shrink to one partial result, however many partitions
    there are, and an applicant with very many records still stays spread out.
    """
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) collapse to one.

    Spark plans this as a hash aggregate with a map-side partial step, so a
    large group of copies shrinks to one row per input partition before the
    shuffle.
    """
    return df.dropDuplicates()


def distinct_table_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """The distinct rows of credit table ``table``, using what it promises.

    A table without repeated rows is returned as it is. A table whose copies
    share a key is de-duplicated on that key alone: the shuffle hashes a few
    id columns instead of whole rows, and columns no later step reads are
    pruned from the scan. Other tables fall back to whole-row distinct.

    Name the ``columns`` that are used besides the copy key if there is text
    among them: the result has only these, and is found by hash, not by sorting.
    """
    if table in UNIQUE_ROW_TABLES:
        return df
    keys = COPY_KEYS.get(table)
    if not keys:
        return distinct_rows(df)
    if columns is not None:
        return distinct_rows(df.select(*map(named, dict.fromkeys([*keys, *columns]))))
    # Written as an aggregate rather than dropDuplicates(keys): the same plan,
    # but Spark 4.1 fails to bind attributes when a keyed Deduplicate feeds
    # both sides of a later set operation.
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(*[F.any_value(named(c)).alias(c) for c in rest])
              .select(*map(named, df.columns)))


def tag_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                parent_key: str | None = None, flag: str = "quarantined") -> DataFrame:
    """``child`` with a boolean ``flag``: true when its key is missing from ``parent``.

    One left join against the parent's distinct keys classifies every row,
    so both the accepted and the orphan rows come out of a single pass. A
    null key never matches and is flagged.
    """
    parent_key = parent_key or child_key
    keys = (parent.select(F.col(parent_key).alias(child_key))
                  .where(F.col(child_key).isNotNull()).distinct()
                  .withColumn("_has_parent", F.lit(True)))
    return (child.join(keys, child_key, "left")
                 .withColumn(flag, F.col("_has_parent").isNull())
                 .select(*map(named, child.columns), flag))
