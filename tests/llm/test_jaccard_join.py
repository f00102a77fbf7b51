"""Near copies against a comparison of all pairs, on texts made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jaccard_join as jj
from riskloom.llm.groups import connected_components


def _sets(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def _expected(rows, size, percent):
    sets = [_sets(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def _rows():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ka", "Lo", "mé", "ti", "ru"]) for _ in range(rng.randint(1, 4)))
    texts = [None, "", " \n", "one two", "One  two", "one two three four", "one two three", "x" * 3000]
    passage = [word() for _ in range(40)]
    for _ in range(6):
        base = [word() for _ in range(rng.randint(30, 160))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 7)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 1)] = [word() for _ in range(rng.randint(0, 2))]
            texts.append(" ".join(copy))
    for _ in range(60):
        own = [word() for _ in range(rng.randint(0, 60))]
        texts.append(" ".join(own + passage * rng.randint(0, 1)))
    # A chain: each text is close to the next one only.
    chain = [word() + str(i) for i in range(200)]
    texts += [" ".join(chain[i * 3:i * 3 + 120]) for i in range(20)]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(14, texts[5]), (21, "another text under an id that repeats")]


@pytest.mark.parametrize("words,percent,bits,together", [(4, 85, 1 << 20, 2048), (5, 80, 1 << 20, 3), (4, 85, 1 << 15, 7)])
def test_components_match_all_pairs(spark, words, percent, bits, together):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int").repartition(5)
    got = jj.link_texts(docs, jj.Rule(words, percent, bits, together)).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == _expected(rows, words, percent)


def test_one_of_each_component_stays(spark):
    # Without rows that repeat an id, every component keeps its smallest id.
    rows = _rows()[:-2]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, _tag string")
    kept = jj.drop_near_copies(docs, jj.Rule(bits=1 << 20))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in _expected(rows, 5, 80)})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jj.link_texts(docs, jj.Rule(bits=1 << 15)).count() == 0


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 199), (199, 198), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {198: 198, 199: 198, 200: 198}


def test_a_cell_of_many_sets_is_compared_as_a_whole():
    # Made-up sets over 300 tokens, most of them in one cell that spans several batches.
    rng = np.random.default_rng(4)
    sizes, cells = rng.integers(100, 130, 90), np.sort(rng.choice([-5, 3, 3, 3, 3, 8], 90))
    sets = [rng.choice(130, size, replace=False) for size in sizes]
    bits = np.zeros((90, 1024), dtype=np.uint8)
    for row, tokens in enumerate(sets):
        bits[row, tokens] = 1
    signature = np.packbits(bits, axis=1).view(np.int64)
    component = rng.integers(0, 60, 90)
    table = pa.table({"row": np.arange(90), "n": sizes, "common": sizes, "place": np.zeros(90, dtype=np.int32), "component": component,
                      "signature": pa.array(signature.tolist(), pa.list_(pa.int64())), "cell": cells})
    got = [tuple(row.values()) for batch in jj._pairer(jj.Rule(percent=80))(iter(table.to_batches(max_chunksize=7)))
           for row in batch.to_pylist()]
    near = {tuple(sorted((i, j), key=lambda k: component[k])) for i in range(90) for j in range(i)
            if cells[i] == cells[j] and component[i] != component[j]
            and 100 * len(set(sets[i]) & set(sets[j])) >= 80 * len(set(sets[i]) | set(sets[j]))}
    assert near and sorted(got) == sorted((a, b, component[a], component[b]) for a, b in near)


def test_the_bitmap_grows_with_the_shared_tokens(spark):
    tokens = spark.range(200_000).select(F.xxhash64("id").alias("token"))
    found = jj._shared_tokens(tokens.unionByName(tokens), jj.Rule().bits)
    assert 16 * 200_000 <= 8 * len(found) <= 32 * 200_000 * 2
    assert len(jj._shared_tokens(tokens.unionByName(tokens), 1 << 16)) * 8 == 1 << 16
