"""Facts about groups of rows, for groups of any size.

A key may belong to a third of all rows. Such a group is dealt over many
parts first; only one row per part meets the others of its key, and the
result goes back to the rows part by part. No task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import ensure_checkpoint_dir

#: Parts into which a group is dealt.
SPREAD = 64


def with_group_facts(rows: DataFrame, keys: list[str], least: dict[str, Column], size: str = "group_size",
                     change: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add to every row the number of rows with its ``keys`` and minima over them.

    ``least`` names the minima. ``change`` may work on the table of groups
    (one row per key) before its columns go back to the rows. Rows with a
    null key get no facts and are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD))).checkpoint()
    parts = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias(size),
                                             *[F.min(c).alias(name) for name, c in least.items()])
    whole = parts.groupBy(*keys).agg(F.sum(size).alias(size), *[F.min(name).alias(name) for name in least])
    told = parts.select(*keys, "_part").join(change(whole) if change else whole, keys)
    return rows.join(told, [*keys, "_part"]).drop("_part")


def _minimum_of_neighbours(edges: DataFrame) -> DataFrame:
    return with_group_facts(edges, ["a"], {"_least": F.col("b")}, "_degree").drop("_degree")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node it is linked with.

    Every round hangs all neighbours of a node onto the smallest of them, the
    larger ones first, then the smaller ones, until each component is a star.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_minimum_of_neighbours(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")))
        small = _minimum_of_neighbours(large)
        edges = (small.where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
                 .unionByName(small.select("a", F.col("_least").alias("b"))).distinct().checkpoint())
    tips = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tips.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def roots(steps: DataFrame) -> DataFrame:
    """``node, component`` where ``steps`` (``a, b``) lead from each ``a`` to one ``b``, never in a circle.

    The component is the node at which the steps end. Each round doubles the
    length of the steps.
    """
    ensure_checkpoint_dir(steps.sparkSession)
    steps = steps.checkpoint()
    while True:
        further = steps.select(F.col("a").alias("b"), F.col("b").alias("_further"))
        longer = steps.join(further, "b", "left").select("a", F.coalesce("_further", "b").alias("b"),
                                                         F.col("_further").isNotNull().alias("_moved")).checkpoint()
        steps = longer.select("a", "b")
        if longer.where("_moved").isEmpty():
            break
    ends = steps.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return steps.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(ends)
