"""Benchmark passages against a plain search, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _tables():
    rng = random.Random(11)
    vocabulary = ["ab", "Été", "9x", "c", "日本", "d'e", "zz"]
    say = lambda n: rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.randint(9, 30))) for i in range(12)] + [(100, "Ab c"), (101, ""), (102, None), (103, "only! these? WORDS"),
                                                                  (None, say(12))]
    texts = [None, "", "...", "only these words", "aab c", "ab c"]
    for _ in range(60):
        i, t = rng.choice(items[:12])
        texts.append(say(rng.randint(0, 25)) + rng.choice(["\n", " "]) + " ".join(_words(t)[rng.randint(0, 3):]) + " " + say(5))
    return [(i, t, "own", 1) for i, t in enumerate(texts)] + [(6, texts[6], "own", 1)], items


def _expected(docs, items):
    out = []
    for i, t, *_ in docs:
        words = _words(t)
        hit, found = set(), set()
        for item, passage in items:
            w = _words(passage)
            if item is None or not w:
                continue
            size = min(10, len(w))
            for window in {tuple(w[k:k + size]) for k in range(len(w) - size + 1)}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == window:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("part_words", [dec.PART_WORDS, 60])
def test_matches_plain_search(spark, tmp_path, monkeypatch, part_words):
    monkeypatch.setattr(dec, "PART_WORDS", part_words)
    docs, items = _tables()
    spark.createDataFrame(docs, "doc_id long, text string, row string, found int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, dec.document_contamination(spark, str(tmp_path)).collect())) == _expected(docs, items)


def test_cut_and_drop(spark):
    docs = spark.createDataFrame([(1, "Én; one two three! end", "x"), (2, "clean", "y"), (3, None, None)],
                                 "doc_id long, text string, found string")
    items = spark.createDataFrame([(7, "One, two three"), (8, "two three")], "item_id long, text string")
    assert {r["doc_id"]: r["text"] for r in dec.cut_passages(docs, items).collect()} == {1: "Én; ! end", 2: "clean", 3: None}
    left = dec.drop_contaminated(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert dec.drop_contaminated(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert dec.find_passages(one, items).select(F.col("found.n_words")).first()[0] == 2
