"""Secret scans against plain regular expressions, on credentials made up here."""

from __future__ import annotations

import random
import re

from riskloom.llm import secrets
from riskloom.llm.trigrams import ANY, trigram_query

# Every credential below is invented for the test.
PARTS = ["password: hunter2x", "PassWord = 'abc'", "token=secret=abcdefg", 'api_key="A1b2C3d4"', "apikey :zzzzzz",
         "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "xAKIAKIA" + "Z9" * 8, "0123456789abcdef" * 2, "0123456789abcdef0123456",
         "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "été 😀", "tok en=abcdefg", "secret", "=", "\n",
         "PASSWD=" + "9f" * 20, "KKey", "toKen=abcdefgh"]


def _texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(["", " ", ", "]) + rng.choice(PARTS) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    return made + [None, "", "secret=" + "a" * 30000, "token=abc123 " * 400]


def _expected(text):
    spans = []
    for n, rule in enumerate(secrets.RULES + secrets.FORMS):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                spans.append((m.start(), n, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_spans_match_plain_search(spark):
    texts = _texts()
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(0, "AKIA" + "B" * 20, "own")]
    rows += [(None, t, "own") for t in ("password: hunter2x", "AKIA" + "C" * 20, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _rules string")
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in secrets.find_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, _expected(t)) for i, t, _ in rows), key=str)


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == ANY
    assert trigram_query("AKIA[A-Z0-9]+") == {frozenset(["aki", "kia"])}
    assert trigram_query("ab(cd|ef)?g") == {frozenset(["abg"]), frozenset(["abc", "bcd", "cdg"]),
                                            frozenset(["abe", "bef", "efg"])}
    assert trigram_query("(foo|ba)x*") == ANY
    assert trigram_query("(hello)+ [a-z]*world") == {frozenset(["hel", "ell", "llo", "wor", "orl", "rld"])}
