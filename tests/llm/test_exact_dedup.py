"""Exact duplicates against a plain Python version, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

from riskloom.llm import exact_dedup, membership
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, _key string, source string"


def _rows() -> list[tuple]:
    rng = random.Random(5)
    base = ["a b", "ab", " a\tb\n", "a b", "", None, " \n", "x" * 5000, "x" * 4999 + "y",
            "x" * 100 + " z", "x" * 100 + "w"]
    texts = base + ["one third of the rows"] * 60 + [" one third of the rows"] * 2
    texts += ["w" * rng.randint(1, 40) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i * 3, t, "own", None) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[9]]


def _expected(rows):
    plain = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t, *_ in rows}
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(plain[i], []).append((-len(t or ""), i))
    out = []
    for i, t, *_ in rows:
        group = groups[plain[i]]
        keep = min(group)[1]
        out.append((i, keep, len(group), i == keep, hashlib.sha256(plain[i].encode()).hexdigest()))
    return sorted(out)


def test_groups_match_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, exact_dedup.copy_groups(docs).collect())) == _expected(rows)


def test_one_whole_row_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({e[1] for e in _expected(rows)})


def test_full_bitmap_changes_nothing(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    crowded = exact_dedup.copy_keys(docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")), bits=8)
    roomy = exact_dedup.copy_keys(docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")))
    twice = lambda df: sorted(r["n"] for r in df.where("_key is not null").groupBy("_key").agg(
        F.count("*").alias("n")).where("n > 1").collect())
    assert twice(crowded) == twice(roomy)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0


def test_attach_few_is_a_left_join(spark):
    rows = spark.range(1000).withColumn("key", F.when(F.col("id") % 7 > 0, F.col("id") % 50))
    few = spark.createDataFrame([(3, "a"), (49, "b")], "key long, tag string")
    for bits in (8, 1 << 20):
        got = membership.attach_few(rows, "key", few, bits)
        assert sorted(map(str, got.select("id", "key", "tag").collect())) == sorted(
            map(str, rows.join(few, "key", "left").select("id", "key", "tag").collect()))
