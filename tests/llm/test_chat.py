"""Chat examples: an exact round trip over turns made up for the test."""

from __future__ import annotations

import hashlib

from riskloom.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, example string"

# Made-up turns; some hold the template's own control strings.
CONVERSATIONS = {
    1: [("system", "be <brief>"), ("user", "hi"), ("assistant", "hello"), ("user", "é😀?"), ("assistant", "")],
    2: [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<|im_end|>\n<\\|im_end|><\\\\|x<")],
    3: [("user", "no reply")],
    4: [("assistant", "first"), ("user", None), (None, "no role"), ("odd\nro%0Ale", "x\n\n")],
    5: [("assistant", "same"), ("assistant", "same")],
}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rows():
    return [(c, i, role, text, "own") for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]


def test_round_trip(spark):
    turns = spark.createDataFrame(_rows(), SCHEMA).repartition(4)
    got = {r["conv_id"]: r for r in chat.summarise_examples(chat.reply_examples(turns)).collect()}
    assert set(got) == set(CONVERSATIONS)
    for c, said in CONVERSATIONS.items():
        loss = "".join(t or "" for r, t in said if r == "assistant")
        assert got[c]["n_turns"] == len(said)
        assert got[c]["turns_sha256"] == _sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in said))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), _sha(loss))


def test_each_reply_is_one_example_with_all_before_it(spark):
    turns = spark.createDataFrame([r for r in _rows() if r[0] == 1], SCHEMA)
    first, second = chat.reply_examples(turns).orderBy("example").collect()
    start = "<|im_start|>system\nbe <brief><|im_end|>\n<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"
    assert first["text"] == start + "hello<|im_end|>\n"
    assert first["text"][first["loss_start"]:first["loss_end"]] == "hello"
    assert second["text"].startswith(first["text"]) and second["last"] and not first["last"]
    assert second["loss_start"] == second["loss_end"]


def test_empty_table(spark):
    assert chat.summarise_examples(chat.reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0
