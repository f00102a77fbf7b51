"""Repeated lines against a comparison with every earlier line, on lines made up here."""

from __future__ import annotations

import random

from riskloom.llm import line_dedup


def _within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _expected(rows):
    earlier, out = [], []
    for i, text in sorted({(i, t) for i, t in rows}, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            gone = line.strip(" ") and any(line == e or min(len(line), len(e)) >= line_dedup.SHORTEST
                                           and _within_one_edit(line, e) for e in earlier)
            earlier.append(line)
            if not gone:
                kept.append(line)
        out.append((i, None if text is None else "\n".join(kept)))
    return dict(out)


def test_matches_every_earlier_line(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abé 😀") for _ in range(rng.randint(1, 60))) for _ in range(25)] + ["aaaaaaaaaaaaaaaaaaaa"]

    def line():
        made = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randint(0, len(made))
            made[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        return "".join(made)
    texts = ["\n".join(line() for _ in range(rng.randint(0, 9))) for _ in range(90)] + [None, "", "\n\n", " \nlast\n"]
    rows = [(i * 5 % 997, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, _gone int").repartition(4)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "_gone", "repeated"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == _expected(rows)


def test_rows_without_an_id(spark):
    again, near = "a line that comes again", "a line that comes agaim"
    rows = [(None, f"{again}\nb\n{again}\nc"), (None, "d\ne\nf\ng"), (1, f"h\n{near}\ne")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["repeated"]) for r in got) == [(f"{again}\nb\nc", 1), ("d\ne\nf\ng", 0), ("h", 2)]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    # Made up: two texts with id 1; only the first line of the second repeats an earlier one.
    rows = [(0, "a line that comes twice"), (1, "a line that comes twice\nsecond line, unlike any other"), (1, "something else here\nand one more line of its own")]
    got = {r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {rows[0][1], "second line, unlike any other", rows[2][1]}
