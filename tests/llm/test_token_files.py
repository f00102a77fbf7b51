"""Token files against the tokenizers library, whole texts at a time."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import token_files as tf

# Made up: odd spacing, control characters, long words, scripts without blanks and control strings.
TEXTS = ["", " ", "a", "two  blanks and   three", "line\n end \n\n x", "tab\t tab \ttab", "it's they'll 'tis", "<|endoftext|> <|endoftext|>",
         "x" * 3000 + " " + "y" * 70, "漢字かな 交じり文。", "1234 5 67, 8.", "\x1c a\x1f b\u00a0c \u2003 d", " leading and trailing ",
         "emoji 😀😀 e\u0301", "long words " * 4000, None]


@pytest.fixture(scope="module")
def file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], tf.TOKENIZER_FILE)


def _expected(file, texts):
    whole = Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    return [[*whole.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_corpus_round_trip(spark, tmp_path, file):
    rows = [(3 * i if i else None, t) for i, t in enumerate(TEXTS)] + [(3, "a"), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    tf.write_token_files(docs, f"{tmp_path}/c", file)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    want = _expected(file, [t for _, t in rows])
    got = sorted(tf.read_token_files(spark, f"{tmp_path}/c").collect(), key=lambda r: r.start)
    assert [r.id for r in got] == [i for i, _ in rows]
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist()
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    by_row = {(r.id, bytes(r.ids)) for r in got}
    assert by_row == {(i, np.array(w, "<u4").tobytes()) for (i, _), w in zip(rows, want)}
    assert len(ids) == sum(map(len, want))
    some = tf.read_token_files(spark, f"{tmp_path}/c", [12, 3, 5]).collect()
    assert sorted(r.id for r in some) == [3, 3, 3, 12]
    assert all(r in got for r in some)


def test_whole_table(spark, sf0001, file):
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    start = 0
    want = {}
    for (id_, _), ids in zip(texts, _expected(file, [t for _, t in texts])):
        want[id_] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in tf.document_token_files(spark, sf0001).collect()} == want


def test_empty_table_and_other_dictionary(spark, tmp_path, file):
    tf.write_token_files(spark.createDataFrame([], "doc_id string, text string"), f"{tmp_path}/c", file)
    assert tf.read_token_files(spark, f"{tmp_path}/c").collect() == []
    with pytest.raises(ValueError):
        tf.unpack_documents(tf.pack_documents([1], [b"x"], 2, b"8 bytes."), None)
