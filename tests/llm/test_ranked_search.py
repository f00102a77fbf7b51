"""Ranked search against scoring every document by the plain formula."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import ranked_search as rs
from riskloom.llm.words import stretches

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return _TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _expected(docs, queries):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(_terms(text))
    out = []
    for q, terms in asked.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(q, k + 1, i if real else None, -s) for k, (s, real, i) in enumerate(sorted(scores)[:rs.BEST])]
    return sorted(out, key=lambda r: (r[0] is not None, r[:2] if r[0] is not None else r[1]))


def _got(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r[:2] if r[0] is not None else r[1]))


def test_whole_tables(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    queries = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    assert _got(rs.item_documents(spark, sf0001)) == _expected(docs, queries)


def test_odd_rows_and_ties(spark):
    # Made up: few words, so that many scores are equal; nulls, repeated rows and shared query ids.
    rnd = np.random.default_rng(4)
    docs = [(i, " ".join(rnd.choice(list("abcdefgÉé"), rnd.integers(0, 9)))) for i in range(700)]
    docs += [(None, "a b c"), (5, "a b c"), (5, "a b c"), (900, None), (901, "?!"), (902, "A " * 3000)]
    queries = [(1, "a b"), (2, "C, c; d"), (2, "é"), (None, "g"), (3, None), (4, "..."), (5, "absent"), (1, "a b")]
    got = rs.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(9),
                            spark.createDataFrame(queries, "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert _got(got) == _expected(docs, queries)


def test_empty_tables(spark, sf0001):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.rank_documents(docs.where(F.lit(False)), queries).collect() == []
    assert rs.rank_documents(docs, queries.where(F.lit(False))).collect() == []


def test_long_texts_are_cut_between_words():
    text = b"aa bbb  cccccccccccccccc d" * 3
    pieces = list(stretches(text, rs._TERM_BYTES, 7))
    assert b"".join(pieces) == text
    assert [t for p in pieces for t in p.split()] == text.split()
    terms = rs.read_queries([("q", b"aa d")]).terms
    whole, cut = (rs.count_terms([t], terms) for t in (b"aa b d, " * 400_000, b"aa b d, " * 4))
    assert whole[0][0] == 1_200_000 and (whole[3] == 100_000 * cut[3]).all()
