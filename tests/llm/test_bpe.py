"""Byte-level BPE against the tiktoken library and as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from riskloom.llm import bpe
from riskloom.llm.perfect_hash import PerfectHash

TEXTS = [None, "", " ", "\n\n  \t x", "don't WE'LL it's", "Überraschung 東京 😀😀 é \x1c\x1f\x85  .",
         "<|endoftext|>", "0123456789" * 30, "a" * 5000, "ab" * 3000, " " * 3000 + "x", "\x00\x01​﻿", "½ ²³ Ⅷ ٣",
         "the the The\r\nthe", "ñandú açaí garçon", "'s's'S", "!?!?!? ...---"]


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.load_vocabulary()


def _reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_same_ids_as_tiktoken(vocabulary):
    encoder, reference, rng = bpe.Encoder(vocabulary), _reference(vocabulary), random.Random(1)
    made = ["".join(rng.choice("aeinrst hoüß'é,.\n12漢") for _ in range(rng.randint(1, 400))) for _ in range(400)]
    for text in [t or "" for t in TEXTS] + made:
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_documents_round_trip(spark, vocabulary, tmp_path):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "own")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    reference = _reference(vocabulary)
    expected = []
    for i, t, _ in rows:
        ids = reference.encode_ordinary(t or "")
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, bpe.document_tokens(spark, str(tmp_path)).collect())) == sorted(expected)


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_perfect_hash(n):
    keys = [b"key%d" % (i * i) for i in range(n)]
    found = PerfectHash(keys)
    assert found.find(keys) == list(range(n))
    assert sorted(found.numbers.tolist()) == list(range(n))
    assert found.find([b"other", b""]) == [-1, -1]
