"""The Merkle manifest against digests computed level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import merkle


def _h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of every leaf."""
    level, places, found = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(places):
            found[leaf] += level[at ^ 1:(at ^ 1) + 1]
        places = [at // 2 for at in places]
        level = [_h("".join(level[k:k + 2])) for k in range(0, len(level), 2)]
    return level[0], found


@pytest.mark.parametrize("height", range(11))
def test_places_are_a_layout_of_subtrees(height):
    levels = merkle.node_places(height)
    assert sorted(np.concatenate(levels).tolist()) == list(range((2 << height) - 1))
    assert levels[-1].tolist() == [0]
    # The lower half of the tree is stored subtree by subtree.
    lower = height + 1 - (height + 1) // 2
    if height:
        for k, root in enumerate(levels[lower - 1]):
            held = np.concatenate([levels[j].reshape(len(levels[lower - 1]), -1)[k] for j in range(lower)])
            assert sorted(held.tolist()) == list(range(int(root), int(root) + (1 << lower) - 1))


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_against_plain_trees(spark, tmp_path, height):
    # Made up: parts of 1 to 140 rows, a null part, odd texts, null ids and repeated rows.
    sizes = {None: 3, "": 1, "a": 4, "b": 16, "c": 17, "é": 140, "z": 5}
    rows = [(i, part, "text %d é" % i if i % 5 else None) for part, n in sizes.items() for i in range(n)] + [(2, "z", "text 2 é"), (None, "z", "")]
    docs = spark.createDataFrame(rows, "id long, part string, text string").repartition(5)
    leaves = docs.select("id", "part", merkle.field_digest("id", "text").alias("leaf"), F.lit(1).alias("path"))
    merkle.write_manifest(leaves, f"{tmp_path}/m", "part", ["id"], "leaf", height)
    found = merkle.row_proofs(spark, f"{tmp_path}/m").withColumn("folded", merkle.folded(F.col("row.leaf"), F.col("path"))) \
                  .withColumn("proof", merkle.path_digest(F.col("path"))).collect()

    def leaf(id_, text):
        return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (id_, text)))
    groups = defaultdict(list)
    for id_, part, text in rows:
        groups[part].append((id_ is not None, id_ or 0, leaf(id_, text)))
    parts = sorted(groups, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([d for *_, d in sorted(groups[p])]) for p in parts}
    root, above = _tree([trees[p][0] for p in parts])
    want = sorted((p or "-", d, trees[p][0], root, _h("".join(siblings + above[k])))
                  for k, p in enumerate(parts) for (*_, d), siblings in zip(sorted(groups[p]), trees[p][1]))
    assert sorted((r.row.part or "-", r.row.leaf, r.subroot, r.root, r.proof) for r in found) == want
    assert {r.folded for r in found} == {root}


def test_changed_rows_and_empty_tables(spark, tmp_path):
    rows = spark.range(20).select("id", F.lit("a").alias("part"), merkle.field_digest("id").alias("leaf"))
    merkle.write_manifest(rows, f"{tmp_path}/m", "part", ["id"], "leaf")
    other = merkle.folded(merkle.field_digest(F.col("row.id") + F.when(F.col("row.id") == 7, 1).otherwise(0)), F.col("path"))
    assert [r.row.id for r in merkle.row_proofs(spark, f"{tmp_path}/m").where(other != F.col("root")).collect()] == [7]
    merkle.write_manifest(rows.limit(0), f"{tmp_path}/none", "part", ["id"], "leaf")
    assert merkle.row_proofs(spark, f"{tmp_path}/none").collect() == []
