"""Language identification: the forward sum by brute force, and held-out accuracy."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_id as lid


def _segmentations(word: bytes):
    if not word:
        yield ()
    for k in range(1, len(word) + 1):
        for rest in _segmentations(word[k:]):
            yield (word[:k], *rest)


def test_forward_pass_sums_all_segmentations():
    tokens = [b"a", b"b", b"ab", b" a", b" ab", b"bab", b"X", b"1", b"abab", b" something"]
    pieces = lid.Pieces(tokens)
    shares = np.random.default_rng(2).random((pieces.size, 2))
    model = lid.Model(pieces, ["x", "y"], shares)
    number = lambda t: int(pieces.find(lid.hash_words(np.frombuffer(t, np.uint8), np.array([0]), np.array([len(t)])))[0])
    assert number(b" something") >= 0
    for word in (b" abab", b" b", b" babab", b" something"):
        got = model.word_scores(np.frombuffer(word, np.uint8)[None, :])[0]
        for k in range(2):
            total = sum(math.prod(shares[number(p), k] for p in cut) for cut in _segmentations(word)
                        if all(number(p) >= 0 for p in cut))
            assert got[k] == pytest.approx(math.log(total))


def test_words_of_any_length(spark):
    # Made up: random shares as small as those of a very large corpus, and words of up to 300 bytes.
    rnd = np.random.default_rng(3)
    tokens = [b"ab", b"abc", b" a", "漢字".encode(), "漢".encode(), b"bcabcabcabcabcabcabcabcabcabcab"]
    pieces = lid.Pieces(tokens)
    model = lid.Model(pieces, ["x", "y"], 10.0 ** -rnd.uniform(1, 14, (pieces.size, 2)))
    spelled = {int(h): k for k, h in enumerate(pieces.hashes)}

    def number(part: bytes) -> int | None:
        data = np.frombuffer(part, np.uint8)
        return spelled.get(int(lid.hash_words(data, np.array([0]), np.array([len(data)]))[0]))

    def score(word: bytes, lang: int) -> float:
        sums = [Fraction(1)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[start] * Fraction(float(model.shares[n, lang])) for start in range(max(0, end - 33), end)
                            if (n := number(word[start:end])) is not None))
        return math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
    texts = [b"abc", b"abcabc" * 8, "漢字漢".encode() * 12, b"zq" * 16, b"x" * 33, b"abc abc" + b"abc" * 99, b""]
    got = model.text_scores(texts)
    for text, row in zip(texts, got):
        want = [sum(score(b" " + w, k) for w in text.split()) for k in range(2)]
        assert row == pytest.approx(want, rel=1e-9)
    # A text in another script changes no other result.
    assert model.text_scores(texts[:2]) == pytest.approx(got[:2])


def test_held_out_accuracy(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    found = lid.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    right = found.where("lang is not null and n > 0").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    # Made-up words of two made-up languages.
    rows = [("aba baab ab", "x")] * 20 + [("zyz zzyy yz", "y")] * 20 + [("zz", None), (None, "x"), ("", "y")]
    model = lid.learn(spark.createDataFrame(rows, "text string, lang string"), [b"ab", b"ba", b"zy", b"yz"])
    texts = [None, "", "12 !?", "😀", "ABA" * 5000, "zy", "漢字"]
    got = [tuple(r["f"]) for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
           .select("i", lid.identify(spark, model, F.col("text")).alias("f")).orderBy("i").collect()]
    assert [g[0] for g in got[:6]] == ["und"] * 4 + ["x", "y"]
    assert got[6][0] in ("x", "y")


def test_nothing_labelled(spark):
    model = lid.learn(spark.createDataFrame([], "text string, lang string"), [b"a"])
    assert model.langs == []
    assert spark.range(1).select(lid.identify(spark, model, F.lit("text")).alias("f")).first()["f"]["lang"] == "und"
