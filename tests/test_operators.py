"""Operators against brute-force Python versions on generated rows.

The rows are made up for the tests: applicant 1 holds a third of them, with
many tied dates, and some keys and dates are null.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.dedup import distinct_rows, tag_orphans
from riskloom.operators.history import group_rank, ordered_gaps
from riskloom.operators.numbering import number_rows
from riskloom.operators.reshape import to_long


def _history(n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 1 if i % 3 == 0 else rnd.randint(2, 400)
        day = None if rnd.random() < 0.05 else -rnd.randint(0, 60 if cust == 1 else 3000)
        rows.append((i, cust, day))
    return rows


@pytest.fixture(scope="module")
def history(spark):
    df = spark.createDataFrame(_history(), "loan long, cust long, day long").repartition(7)
    return df


def test_number_rows_is_a_global_dense_order(spark, history):
    got = number_rows(history, [F.col("cust").asc(), F.col("day").desc_nulls_last(),
                                F.col("loan").asc()], "n", num_partitions=5)
    rows = sorted(_history(), key=lambda r: (r[1], -(r[2]) if r[2] is not None else float("inf"), r[0]))
    want = {r[0]: i for i, r in enumerate(rows)}
    assert {r.loan: r.n for r in got.collect()} == want


def test_group_rank_with_a_hot_group(spark, history):
    got = group_rank(history.where(F.col("day").isNotNull()), "cust",
                     [F.col("day").desc(), F.col("loan").asc()], "rank")
    by_cust = {}
    for loan, cust, day in _history():
        if day is not None:
            by_cust.setdefault(cust, []).append((-day, loan))
    want = {}
    for cust, items in by_cust.items():
        for i, (_, loan) in enumerate(sorted(items)):
            want[loan] = i + 1
    assert {r.loan: r.rank for r in got.collect()} == want


def test_group_rank_over_many_partitions(spark):
    # Made up: groups that fill several partitions, null groups and texts; 40 partitions, small batches.
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, "a", "a", "a", "b", f"g{i % 50}"]), rnd.choice([None, 1, 2])) for i in range(4000)]
    want, seen = {}, {}
    for i, a, b in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2] is not None, r[2] or 0, r[0])):
        seen[a, b] = want[i] = seen.get((a, b), 0) + 1
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    for k, v in zip(before, ("40", "7", "false")):
        spark.conf.set(k, v)
    try:
        df = spark.createDataFrame(rows, "id long, a string, b int")
        got = group_rank(df, ["a", "b"], [F.col("id").asc()], "rank").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.id: r["rank"] for r in got} == want
    assert group_rank(df.limit(0), "a", [F.col("id").asc()], "rank").collect() == []


def test_ordered_gaps_with_ties(spark, history):
    got = ordered_gaps(history, "cust", "day", "loan", "gap", descending=True)
    want = {}
    by_cust = {}
    for loan, cust, day in _history():
        if day is None:
            want[loan] = None
        else:
            by_cust.setdefault(cust, []).append((-day, loan, day))
    for items in by_cust.values():
        previous = None
        for _, loan, day in sorted(items):
            want[loan] = 0 if previous is None else abs(day - previous)
            previous = day
    assert {r.loan: r.gap for r in got.collect()} == want


def test_tag_orphans_and_distinct(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (9, "d")],
                                  "k long, v string")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    got = {r.v: (r.k, r.quarantined) for r in tag_orphans(distinct_rows(child), parent, "k").collect()}
    assert got == {"a": (1, False), "b": (2, False), "c": (None, True), "d": (9, True)}


def test_to_long_keeps_odd_feature_names(spark):
    df = spark.createDataFrame([(1, 0.5, None)], "id long, a double, b double")
    got = to_long(df, ["id"], [("x.y z", F.col("a")), ("X.Y Z", F.col("b"))])
    assert sorted((r.feature, r.value) for r in got.collect()) == [("X.Y Z", None), ("x.y z", 0.5)]
