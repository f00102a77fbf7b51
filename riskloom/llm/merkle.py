"""A Merkle manifest: proves for every row of a dataset that it is unchanged.

The rows of each part of the dataset are the leaves of a tree of digests; the
roots of the parts, in order of the part, are the leaves of one more tree,
whose root stands for the whole dataset. Every two consecutive nodes of a level
become one node above; a node left over is hashed alone. Digests are SHA-256 in
lower-case hex, and a node's digest is that of its children's text.

Trees are stored as aligned subtrees of up to ``HEIGHT`` levels, one row each,
and the roots of these blocks are the leaves of the next tier of blocks, so no
task ever holds more than ``2 ** HEIGHT`` leaves. Inside a block the nodes lie in
van Emde Boas order: the tree is cut at half its height and the upper half is
stored first, then each lower subtree, all of them cut again in the same way.
Whatever the size of a memory page, a path from a leaf to the root then touches
few of them. ``node_places`` gives the place of any node; the blocks are filled
and siblings found through it.

A null part is a part of its own and comes first. Repeated rows are leaves of
their own. A single leaf is the root of its tree; an empty dataset has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import bound_batches
from riskloom.operators.history import group_rank
from riskloom.sources.sinks import list_children

#: Levels above the leaves of a full block.
HEIGHT = 10
_DIGEST = 32
_PATH = "array<struct<left boolean, digest string>>"


def field_digest(*columns: Column | str) -> Column:
    """The digest of a row's values: each as its size in UTF-8 bytes, a colon and the value; null as ``-``."""
    def told(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(told, columns)), 256)


def _places(depth: np.ndarray, index: np.ndarray, levels: int) -> np.ndarray:
    """Where nodes of a complete tree of ``levels`` levels are stored; the root has depth 0."""
    if levels == 1:
        return np.zeros(len(depth), dtype=np.int64)
    upper = levels // 2
    lower = levels - upper
    out = np.empty(len(depth), dtype=np.int64)
    high = depth < upper
    out[high] = _places(depth[high], index[high], upper)
    below = depth[~high] - upper
    subtree = index[~high] >> below
    inside = index[~high] - (subtree << below)
    out[~high] = (1 << upper) - 1 + subtree * ((1 << lower) - 1) + _places(below, inside, lower)
    return out


@cache
def node_places(height: int) -> tuple[np.ndarray, ...]:
    """For each level from the leaves up, the places of its nodes in a tree of ``height`` levels above the leaves."""
    return tuple(_places(np.full(1 << depth, depth), np.arange(1 << depth), height + 1) for depth in range(height, -1, -1))


def build_block(leaves: list[str], height: int) -> bytes:
    """All digests of a block in van Emde Boas order; places without a node are zero."""
    nodes = np.zeros(((2 << height) - 1, _DIGEST), dtype=np.uint8)
    level = leaves
    for places in node_places(height):
        nodes[places[:len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), dtype=np.uint8).reshape(-1, _DIGEST)
        level = [sha256("".join(level[k:k + 2]).encode()).hexdigest() for k in range(0, len(level), 2)]
    return nodes.tobytes()


def block_siblings(nodes: bytes, leaves: int) -> pa.ListArray:
    """For each leaf, ``left, digest`` of its sibling on every level below the root; null where a node was hashed alone."""
    stored = [nodes[k:k + _DIGEST].hex() for k in range(0, len(nodes), _DIGEST)]
    height = len(stored).bit_length() - 1
    digests = np.full((leaves, height), None, dtype=object)
    left = np.zeros((leaves, height), dtype=bool)
    for k, places in enumerate(node_places(height)[:-1]):
        own = np.arange(leaves) >> k
        sibling = own ^ 1
        real = np.flatnonzero(sibling <= own[-1])
        digests[real, k] = [stored[at] for at in places[sibling[real]].tolist()]
        left[:, k] = sibling < own
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * height, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(left.ravel()), pa.array(digests.ravel(), pa.string())], ["left", "digest"]))


def _block_builder(most: int):
    @F.arrow_udf("struct<nodes binary, top string>")
    def build(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for blocks, lists in batches:
            nodes, tops = [], []
            for block, leaves in zip(blocks.to_pylist(), lists):
                leaves = leaves.as_py()
                # A block that is a whole tree ends at its root, others go up to the next tier. All blocks
                # but the last are full, and a full block ends where the next tier begins.
                whole = block == 0 and len(leaves) < 1 << most
                height = (len(leaves) - 1).bit_length() if whole else most
                made = build_block(leaves, height)
                root = int(node_places(height)[-1][0]) * _DIGEST
                nodes.append(made)
                tops.append(made[root:root + _DIGEST].hex())
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(tops, pa.string())], ["nodes", "top"])
    return build


def _with_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every leaf of the blocks: its entry, its siblings in the block and what else is told of the block."""
    for batch in batches:
        told = batch.drop_columns(["entries", "nodes"])
        for i in range(batch.num_rows):
            entries = batch.column("entries")[i].values
            siblings = block_siblings(batch.column("nodes")[i].as_py(), len(entries))
            own = told.take(pa.array(np.full(len(entries), i)))
            yield pa.RecordBatch.from_arrays([*own.columns, entries, siblings], [*own.schema.names, "entry", "siblings"])


def _write_tiers(leaves: DataFrame, path: str, height: int) -> list[str]:
    """Stores the trees of ``leaves`` (``tree, place, digest, entry``) in tiers of blocks; the last tier has one block a tree."""
    bound_batches(leaves.sparkSession)
    spark, tiers = leaves.sparkSession, []
    while True:
        block = F.shiftright("place", height)
        blocks = leaves.groupBy("tree", block.alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "entry"))).alias("_leaves"))
        tiers.append(f"{path}/{len(tiers)}")
        blocks.select("tree", "block", F.col("_leaves.entry").alias("entries"),
                      _block_builder(height)(F.col("block"), F.col("_leaves.digest")).alias("_made")) \
              .select("tree", "block", "entries", "_made.*").write.parquet(tiers[-1])
        stored = spark.read.parquet(tiers[-1])
        if stored.where("block > 0").isEmpty():
            return tiers
        leaves = stored.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"), F.col("block").alias("entry"))


def write_manifest(rows: DataFrame, path: str, part: str, order: list[str], digest: str,
                   height: int = HEIGHT) -> None:
    """Stores the manifest of ``rows`` under ``path``, a new folder.

    ``digest`` is a column with each row's digest, ``order`` the order of the
    rows within their ``part``. All columns are kept beside the leaves, so hand
    in the few that tell rows apart, not the texts; maps can't be among them.
    """
    placed = group_rank(rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("entry"), F.col(part).alias("part"),
                                    F.struct(*order, digest).alias("_order"), F.col(digest).alias("digest")),
                        "part", [F.col("_order").asc()], "_rank")
    # Structs are equal where nulls in them are, so a null part finds its rows again.
    tiers = _write_tiers(placed.select(F.struct("part").alias("tree"), (F.col("_rank") - 1).alias("place"), "digest", "entry"),
                         f"{path}/parts", height)
    tops = rows.sparkSession.read.parquet(tiers[-1]).select("tree", "tree.part", F.col("top").alias("digest"), F.lit(0).alias("_all"))
    numbered = group_rank(tops, "_all", [F.col("part").asc()], "_rank")
    _write_tiers(numbered.select(F.col("_all").alias("tree"), (F.col("_rank") - 1).alias("place"), "digest",
                                 F.struct("tree", F.col("digest").alias("subroot")).alias("entry")), f"{path}/whole", height)


def _prove(spark: SparkSession, path: str, above: DataFrame) -> DataFrame:
    """The entries of the lowest tier under ``path`` with their ``path`` to the root, and what ``above`` tells of their tree.

    ``above`` has ``tree``, ``path`` (from the root of the tree on) and other columns.
    """
    told = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(list_children(spark, path)):
        blocks = spark.read.parquet(f"{path}/{tier}").drop("top").join(told, ["tree", "block"])
        kinds = {f.name: f.dataType for f in blocks.schema}
        schema = T.StructType([f for f in blocks.schema if f.name not in ("entries", "nodes")]) \
            .add("entry", kinds["entries"].elementType).add("siblings", kinds["path"])
        leaves = blocks.mapInArrow(_with_siblings, schema).withColumn("path", F.concat("siblings", "path")).drop("siblings", "block")
        told = leaves.withColumnRenamed("entry", "block")
    return leaves


def row_proofs(spark: SparkSession, path: str) -> DataFrame:
    """``row, subroot, root, path`` for every row of the manifest under ``path``.

    ``row`` has the columns that the manifest was written with. ``path`` lists
    the siblings from the leaf up to the root of the dataset: whether each is
    the ``left`` one, and its ``digest``, null on levels where a node stands alone.
    """
    bound_batches(spark)
    top = spark.read.parquet(f"{path}/whole/{list_children(spark, f'{path}/whole')[-1]}")
    whole = _prove(spark, f"{path}/whole", top.select("tree", F.col("top").alias("root"), F.array().cast(_PATH).alias("path")))
    parts = whole.select("entry.tree", "entry.subroot", "root", "path")
    return _prove(spark, f"{path}/parts", parts).select(F.col("entry").alias("row"), "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from the digest of a row and its siblings."""
    return F.aggregate(path, leaf, lambda own, s: F.sha2(
        F.when(s["digest"].isNull(), own).when(s["left"], F.concat(s["digest"], own)).otherwise(F.concat(own, s["digest"])), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(path["digest"], ""), 256)
